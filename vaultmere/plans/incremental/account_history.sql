-- uses: usable_account_changes
WITH moments AS (
    SELECT DISTINCT ON (account_id, changed_at)
        *,
        if(
            op = 'D',
            NULL,
            struct_pack(customer_id, account_type, open_date, status, branch_country)
        )
            AS state
    FROM usable_account_changes
    ORDER BY account_id, changed_at, change_id DESC
),
turning_points AS (
    FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT
    account_id, customer_id, account_type, open_date, status, branch_country, change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM turning_points
QUALIFY op != 'D'
