-- uses: monthly_transaction_summary
SELECT * FROM monthly_transaction_summary
