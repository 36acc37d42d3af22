SELECT 'customers_raw' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'accounts_raw', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts_raw)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'transactions_raw', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions_raw)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
