-- uses: silver_customers, silver_accounts, transactions_upsert
WITH owned AS (FROM silver_accounts SEMI JOIN silver_customers USING (customer_id)),
earlier AS (FROM transactions_deduplicated JOIN owned USING (account_id) WHERE is_flagged),
later AS (FROM transactions_upsert JOIN owned USING (account_id) WHERE is_flagged)
SELECT
    transaction_id,
    if(earlier.amount IS NULL, 'new', if(later.amount IS NULL, 'withdrawn', 'changed'))
        AS change_type,
    earlier.customer_id AS old_customer_id,
    later.customer_id AS new_customer_id,
    earlier.amount AS old_amount,
    later.amount AS new_amount,
    earlier.flagged_reason AS old_reason,
    later.flagged_reason AS new_reason
FROM earlier
FULL JOIN later USING (transaction_id)
WHERE (old_customer_id, old_amount, old_reason)
    IS DISTINCT FROM (new_customer_id, new_amount, new_reason)
