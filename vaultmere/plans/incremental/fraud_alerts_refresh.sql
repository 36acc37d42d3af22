-- uses: transactions_upsert, accounts_cdc_merge, silver_customers
SELECT
    transaction_id, account_id, customer_id, first_name, last_name, risk_segment,
    txn_timestamp, amount, currency, merchant, channel, merged.country, flagged_reason
FROM transactions_upsert AS merged
JOIN accounts_cdc_merge USING (account_id)
JOIN silver_customers USING (customer_id)
WHERE is_flagged
