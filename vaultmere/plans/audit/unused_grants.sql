-- uses: grant_uses
SELECT catalog_grants.*, max(event_time) AS last_used_at
FROM catalog_grants
LEFT JOIN grant_uses ON used_grant IS NOT DISTINCT FROM catalog_grants
WHERE privilege_type IN ('SELECT', 'ALL PRIVILEGES')
GROUP BY ALL
HAVING coalesce(last_used_at < TIMESTAMPTZ '2025-04-02', true)
