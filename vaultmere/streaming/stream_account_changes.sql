-- uses: accounts_cdc_merge
SELECT * FROM accounts_cdc_merge
