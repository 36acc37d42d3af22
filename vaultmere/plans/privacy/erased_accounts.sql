-- uses: retention_purge
SELECT customer_id, account_id FROM silver_accounts SEMI JOIN retention_purge USING (customer_id)
