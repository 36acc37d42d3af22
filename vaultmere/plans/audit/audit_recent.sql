SELECT
    event_time,
    user_identity.email AS user_email,
    action_name,
    request_params['full_name_arg'] AS object_name
FROM audit_log
WHERE service_name = 'unityCatalog' AND starts_with(object_name, 'corebank')
ORDER BY event_time DESC, event_id DESC
LIMIT 100
