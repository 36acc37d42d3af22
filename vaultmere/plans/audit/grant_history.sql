-- uses: audit_events
WITH changes AS (
    SELECT *, request_params['principal'] AS principal, request_params['privilege'] AS privilege
    FROM audit_events
    WHERE service_name = 'unityCatalog' AND action_name IN ('grantPrivilege', 'revokePrivilege')
        AND status_code = 200 AND object_name || principal || privilege IS NOT NULL
),
numbered AS (
    SELECT *, action_name = 'grantPrivilege' AS grants, count(*) FILTER (NOT grants) OVER (
        PARTITION BY object_name, principal, privilege
        ORDER BY event_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_revokes
    FROM changes
)
SELECT
    object_name, principal, privilege,
    first(event_id ORDER BY event_time, event_id) AS grant_event_id,
    min(event_time) AS granted_at,
    first(user_email ORDER BY event_time, event_id) AS granted_by,
    max(event_time) FILTER (NOT grants) AS revoked_at,
    max(user_email) FILTER (NOT grants) AS revoked_by
FROM numbered
GROUP BY object_name, principal, privilege, earlier_revokes
HAVING bool_or(grants)
