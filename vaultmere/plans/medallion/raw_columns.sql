SELECT table_name, column_name, ordinal_position, data_type = 'VARCHAR' AS is_text
FROM information_schema.columns
WHERE table_name IN ('customers_raw', 'accounts_raw', 'transactions_raw')
