-- uses: transactions_deduplicated
WITH judged AS (
    SELECT
        high_limit, foreign_limit, is_fraud,
        amount > if(is_foreign, least(high_limit, foreign_limit), high_limit) AS flagged
    FROM (
        SELECT high_limit, unnest([250, 500, 1000, 1500]) AS foreign_limit
        FROM unnest([2000, 3000, 4000, 5000]) AS limits (high_limit)
    )
    LEFT JOIN transactions_deduplicated ON true
    LEFT JOIN fraud_labels USING (transaction_id)
)
SELECT
    high_limit,
    foreign_limit,
    count(*) FILTER (flagged) AS flagged_count,
    count(*) FILTER (flagged AND is_fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS fraud_recall
FROM judged
GROUP BY high_limit, foreign_limit
