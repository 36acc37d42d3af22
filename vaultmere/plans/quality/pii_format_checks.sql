-- uses: silver_customers
SELECT
    customer_id,
    field_name,
    length(field)::INTEGER AS value_length,
    field_name IN ('ssn', 'phone') AND value_length BETWEEN 1 AND 4 AS mask_reveals_all
FROM (UNPIVOT silver_customers ON email, phone, ssn, zip INTO NAME field_name VALUE field)
WHERE NOT CASE field_name
    WHEN 'email' THEN field LIKE '_%@%_' AND field NOT LIKE '%@%@%' AND field NOT LIKE '% %'
    WHEN 'phone' THEN regexp_full_match(field, '\+1-\d{3}-\d{3}-\d{4}')
    WHEN 'ssn' THEN regexp_full_match(field, '\d{9}')
    WHEN 'zip' THEN regexp_full_match(field, '\d{5}')
END
