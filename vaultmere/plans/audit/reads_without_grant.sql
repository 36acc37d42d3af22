-- uses: grant_uses
SELECT
    user_email,
    table_full_name,
    count(*) AS read_count,
    max(event_time) AS last_read_at,
    user_email IN (SELECT member_name FROM group_members WHERE member_type = 'USER') AS known_user
FROM table_reads
ANTI JOIN grant_uses USING (event_id)
WHERE len(string_split(table_full_name, '.')) = 3
GROUP BY user_email, table_full_name
