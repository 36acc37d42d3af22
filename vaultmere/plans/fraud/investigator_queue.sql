-- uses: fraud_alerts
WITH cases AS (
    SELECT
        customer_id,
        count(*) AS alert_count,
        sum(amount)::DECIMAL(23, 2) AS alert_amount,
        max(txn_timestamp) AS last_alert_at,
        first(flagged_reason ORDER BY frequency DESC, flagged_reason) AS top_reason
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id, flagged_reason) AS frequency
        FROM fraud_alerts
    )
    GROUP BY ALL
)
SELECT
    customer_id,
    risk_segment,
    'XXX-XXX-' || right(phone, 4) AS masked_phone,
    cases.* EXCLUDE (customer_id),
    row_number() OVER (
        ORDER BY list_position(['high', 'medium'], risk_segment), alert_amount DESC, customer_id
    ) AS queue_position
FROM cases
JOIN silver_customers USING (customer_id)
