-- uses: audit_events
SELECT event_id, event_time, user_email, object_name AS table_full_name
FROM audit_events
WHERE service_name = 'unityCatalog' AND action_name = 'getTable' AND status_code = 200
    AND user_email IS NOT NULL AND object_name IS NOT NULL
