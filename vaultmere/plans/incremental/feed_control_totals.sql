-- uses: transaction_feed_ingest
WITH trailers AS (
    SELECT DISTINCT ON (file_name)
        file_name,
        split_part(raw_line, '|', 2)::BIGINT AS trailer_count,
        split_part(raw_line, '|', 3)::DECIMAL(25, 2) AS trailer_total
    FROM transaction_feed
    WHERE regexp_full_match(raw_line, 'T\|\d{1,18}\|-?\d{1,18}\.\d\d')
    ORDER BY file_name, line_id DESC
),
details AS (
    SELECT
        file_name,
        count(*) FILTER (well_formed) AS detail_count,
        count(*) FILTER (NOT well_formed) AS malformed_count,
        coalesce(sum(amount), 0)::DECIMAL(25, 2) AS amount_total
    FROM transaction_feed
    LEFT JOIN transaction_feed_ingest USING (line_id, file_name)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN trailer_count IS NULL THEN 'NO_TRAILER'
        WHEN detail_count = trailer_count AND amount_total = trailer_total AND malformed_count = 0
            THEN 'BALANCED'
        ELSE 'MISMATCH'
    END AS status
FROM details
LEFT JOIN trailers USING (file_name)
