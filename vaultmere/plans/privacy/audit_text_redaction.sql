WITH commands AS (
    SELECT DISTINCT
        event_id,
        request_params['command_text'] AS original,
        '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}' AS email,
        '\+1-\d{3}-\d{3}-\d{4}' AS phone,
        '(^|\D)(?:\d{9}|\d{3}-\d{2}-\d{4})(\D|$)' AS ssn,
        regexp_replace(original, email, '[EMAIL]', 'g') AS no_emails,
        regexp_replace(no_emails, phone, '[PHONE]', 'g') AS no_phones
    FROM audit_log
    WHERE original IS NOT NULL
)
SELECT
    event_id,
    -- Twice, because a match uses up the character that separates it from the next one.
    regexp_replace(regexp_replace(no_phones, ssn, '\1[SSN]\2', 'g'), ssn, '\1[SSN]\2', 'g')
        AS redacted_text,
    len(regexp_extract_all(original, email))::INTEGER AS email_count,
    len(regexp_extract_all(no_emails, phone))::INTEGER AS phone_count,
    (len(string_split(redacted_text, '[SSN]')) - len(string_split(no_phones, '[SSN]')))::INTEGER
        AS ssn_count
FROM commands
