-- uses: owned_transactions
SELECT
    transaction_id, account_id, customer_id, first_name, last_name, risk_segment, txn_timestamp,
    amount, currency, merchant, channel, country, flagged_reason
FROM owned_transactions
WHERE is_flagged
