-- uses: audit_events, pii_tables
SELECT
    user_email,
    table_full_name,
    date_trunc('month', event_time) AS access_month,
    count(*) FILTER (status_code = 200) AS read_count,
    count(*) FILTER (status_code = 403) AS denied_count,
    min(event_time) AS first_at,
    max(event_time) AS last_at
FROM audit_events
JOIN pii_tables ON object_name = table_full_name
WHERE service_name = 'unityCatalog' AND action_name = 'getTable' AND status_code IN (200, 403)
GROUP BY ALL
