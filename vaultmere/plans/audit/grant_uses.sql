-- uses: table_reads, group_membership_closure
WITH identities AS (
    SELECT user_email, group_name AS grantee FROM group_membership_closure
    UNION SELECT user_email, user_email FROM table_reads
)
SELECT catalog_grants AS used_grant, event_id, event_time
FROM (SELECT *, string_split(table_full_name, '.') AS part FROM table_reads)
JOIN identities USING (user_email)
JOIN catalog_grants ON catalog_grants.grantee = identities.grantee AND table_catalog = part[1]
WHERE len(part) = 3 AND privilege_type IN ('SELECT', 'ALL PRIVILEGES')
    AND (table_schema IS NULL OR table_schema = part[2] AND coalesce(table_name = part[3], true))
