-- uses: fraud_alerts
SELECT * FROM fraud_alerts
