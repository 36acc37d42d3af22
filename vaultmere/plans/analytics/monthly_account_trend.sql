-- uses: monthly_transaction_summary
WITH calendar AS (
    SELECT account_id, unnest(generate_series(
        min(txn_month), (SELECT max(txn_month) FROM monthly_transaction_summary), INTERVAL 1 MONTH
    )) AS txn_month
    FROM monthly_transaction_summary
    GROUP BY account_id
),
series AS (
    SELECT
        account_id, txn_month,
        coalesce(txn_count, 0) AS txn_count,
        coalesce(total_amount, 0) AS total_amount
    FROM calendar
    LEFT JOIN monthly_transaction_summary USING (account_id, txn_month)
)
SELECT
    *,
    (total_amount - lag(total_amount) OVER in_order)::DECIMAL(23, 2) AS amount_change,
    100 * amount_change / nullif(lag(total_amount) OVER in_order, 0) AS change_pct,
    (sum(total_amount) OVER in_order)::DECIMAL(33, 2) AS running_amount
FROM series
WINDOW in_order AS (PARTITION BY account_id ORDER BY txn_month)
