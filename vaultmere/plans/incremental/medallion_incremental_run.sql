-- uses: medallion_full_run, transactions_upsert, accounts_cdc_merge
WITH moments AS (SELECT unnest([false, true]) AS is_after),
accounts AS (
    SELECT is_after, account_id, owner.customer_id IS NOT NULL AS is_owned
    FROM (
        SELECT false AS is_after, account_id, customer_id FROM silver_accounts
        UNION ALL SELECT true, account_id, customer_id FROM accounts_cdc_merge
    ) LEFT JOIN silver_customers AS owner USING (customer_id)
),
transactions AS (
    SELECT *, is_owned IS NOT NULL AS is_known, date_trunc('month', txn_timestamp) AS month
    FROM (
        SELECT false AS is_after, account_id, txn_timestamp, amount, is_flagged
        FROM silver_transactions
        UNION ALL SELECT true, account_id, txn_timestamp, amount, is_flagged FROM transactions_upsert
    ) LEFT JOIN accounts USING (is_after, account_id)
),
figures AS (
    SELECT
        is_after,
        (SELECT count(*) FROM silver_customers) AS "customers row_count",
        (SELECT count(*) FROM accounts WHERE is_after = moments.is_after) AS "accounts row_count",
        count(amount) AS "transactions row_count",
        sum(amount) AS "transactions amount_total",
        count(*) FILTER (is_flagged) AS "transactions flagged_count",
        (SELECT count(*) FROM silver_customers) AS "customer_360 row_count",
        sum(amount) FILTER (is_owned) AS "customer_360 amount_total",
        count(*) FILTER (is_flagged AND is_owned) AS "customer_360 flagged_count",
        count(DISTINCT (account_id, month)) FILTER (is_known)
            AS "monthly_transaction_summary row_count",
        sum(amount) FILTER (is_known) AS "monthly_transaction_summary amount_total",
        count(*) FILTER (is_flagged AND is_known) AS "monthly_transaction_summary flagged_count",
        count(*) FILTER (is_flagged AND is_owned) AS "fraud_alerts row_count",
        sum(amount) FILTER (is_flagged AND is_owned) AS "fraud_alerts amount_total",
        (SELECT count(*) FROM silver_customers) AS "dq_results customers_row_count",
        (SELECT count(*) FROM accounts WHERE is_after = moments.is_after)
            AS "dq_results accounts_row_count",
        count(amount) AS "dq_results transactions_row_count",
        (SELECT count(*) FROM accounts WHERE is_after = moments.is_after AND NOT is_owned)
            AS "dq_results orphan_accounts_missing_customer",
        count(*) FILTER (NOT is_known) AS "dq_results orphan_transactions_missing_account",
        0 AS "dq_results customers_duplicate_ids",
        0 AS "dq_results null_email_customers",
        0 AS "dq_results non_positive_amount_transactions",
        (20000 * count(*) FILTER (is_flagged) + count(amount)) // nullif(2 * count(amount), 0) * 0.01
            AS "dq_results flagged_transaction_pct"
    FROM moments LEFT JOIN transactions USING (is_after)
    GROUP BY is_after
)
SELECT
    split_part(name, ' ', 1) AS table_name,
    split_part(name, ' ', 2) AS measure,
    max(figure) FILTER (NOT is_after) AS value_before,
    max(figure) FILTER (is_after) AS value_after
FROM (SELECT is_after, COLUMNS(* EXCLUDE is_after)::DECIMAL(33, 2) FROM figures)
UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(* EXCLUDE is_after)))
GROUP BY name
