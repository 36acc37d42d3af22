-- uses: transactions_deduplicated
SELECT
    transaction_id, account_id, amount, median_amount,
    (quantile_disc(abs(amount - median_amount), 0.5) OVER account)::DECIMAL(12, 2)
        AS median_deviation,
    is_flagged
FROM (
    SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY account_id) AS median_amount
    FROM transactions_deduplicated
)
WINDOW account AS (PARTITION BY account_id)
QUALIFY count(*) OVER account >= 10 AND median_deviation > 0
    AND amount > median_amount + 20 * median_deviation
