SELECT DISTINCT *
FROM account_changes
WHERE op = 'D'
    OR customer_id IS NOT NULL AND account_type IS NOT NULL AND open_date IS NOT NULL
    AND status IN ('ACTIVE', 'DORMANT', 'CLOSED')
