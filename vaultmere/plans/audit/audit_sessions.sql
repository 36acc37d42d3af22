-- uses: audit_events
WITH pauses AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY user_email ORDER BY event_time) AS pause
    FROM audit_events
    WHERE user_email IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_email ORDER BY event_time) AS session_number
    FROM pauses
)
SELECT
    user_email,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT object_name) AS object_count,
    count(*) FILTER (status_code = 403) AS denied_count
FROM numbered
GROUP BY user_email, session_number
