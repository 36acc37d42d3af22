-- uses: audit_events
WITH pauses AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY user_email ORDER BY event_time) AS pause
    FROM audit_events
    WHERE user_email IS NOT NULL AND status_code = 403
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY user_email ORDER BY event_time) AS burst
    FROM pauses
)
SELECT
    user_email,
    min(event_time) AS burst_start,
    max(event_time) AS burst_end,
    count(*) AS denied_count,
    count(DISTINCT object_name) AS object_count
FROM numbered
GROUP BY user_email, burst
HAVING denied_count >= 5
