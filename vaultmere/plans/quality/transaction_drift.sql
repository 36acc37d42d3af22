-- uses: valid_transactions
WITH counts AS (
    SELECT feature, date_trunc('month', txn_timestamp) AS txn_month, [category] AS category,
        count(*) AS n
    FROM valid_transactions
    UNPIVOT INCLUDE NULLS (category FOR feature IN (channel, txn_type, country))
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (txn_month + INTERVAL 1 MONTH AS txn_month) FROM counts),
shares AS (
    SELECT
        feature,
        txn_month,
        (coalesce(counts.n, 0) + 1) / (sum(counts.n) OVER pair + count(*) OVER pair) AS p,
        (coalesce(earlier.n, 0) + 1) / (sum(earlier.n) OVER pair + count(*) OVER pair) AS q
    FROM counts
    FULL JOIN earlier USING (feature, txn_month, category)
    WINDOW pair AS (PARTITION BY feature, txn_month)
)
SELECT feature, txn_month, count(*) AS category_count, sum((p - q) * ln(p / q)) AS psi
FROM shares
WHERE p IS NOT NULL AND q IS NOT NULL
GROUP BY ALL
