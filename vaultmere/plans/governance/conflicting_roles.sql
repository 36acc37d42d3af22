-- uses: group_membership_closure
WITH memberships AS (
    SELECT
        *,
        group_name IN ('analysts', 'fraud_investigators') AS is_masked,
        group_name IN ('admins', 'compliance_officers', 'data_engineers') AS is_clear
    FROM group_membership_closure
)
SELECT
    user_email,
    string_agg(group_name, ',' ORDER BY group_name) FILTER (is_masked) AS masked_roles,
    string_agg(group_name, ',' ORDER BY group_name) FILTER (is_clear) AS clear_roles,
    min(hop_count) FILTER (is_clear) AS clear_hop_count
FROM memberships
GROUP BY user_email
HAVING bool_or(is_masked) AND bool_or(is_clear)
