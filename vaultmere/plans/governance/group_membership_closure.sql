WITH RECURSIVE reached (user_email, group_name, hop_count) USING KEY (user_email, group_name) AS (
    SELECT member_name, group_name, 1 FROM group_members WHERE member_type = 'USER'
    UNION ALL
    SELECT reached.user_email, parent.group_name, reached.hop_count + 1
    FROM reached
    JOIN group_members AS parent ON member_type = 'GROUP' AND member_name = reached.group_name
    ANTI JOIN recurring.reached AS known
        ON known.user_email = reached.user_email AND known.group_name = parent.group_name
)
FROM reached
