-- uses: silver_customers
SELECT
    birth_decade, state, city,
    count(*) AS customer_count,
    count(DISTINCT risk_segment) AS risk_segment_count,
    (sum(count(*)) OVER (PARTITION BY birth_decade, state))::BIGINT AS state_customer_count,
    if(customer_count >= 5, 'city', if(state_customer_count >= 5, 'state', 'none')) AS safe_level
FROM (SELECT *, (floor(year(dob) / 10) * 10)::INTEGER AS birth_decade FROM silver_customers)
GROUP BY birth_decade, state, city
