SELECT *
FROM customers_raw
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC, first_name DESC, last_name DESC, email DESC, phone DESC, ssn DESC,
        dob DESC, address DESC, city DESC, state DESC, zip DESC, country DESC, risk_segment DESC
) = 1
