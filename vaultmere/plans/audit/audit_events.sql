SELECT DISTINCT ON (event_id)
    *,
    lower(user_identity.email) AS user_email,
    lower(request_params['full_name_arg']) AS object_name,
    response.status_code AS status_code
FROM audit_log
