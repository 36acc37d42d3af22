-- uses: broken_rules
SELECT table_name, row_key, array_to_string(rules, ',') AS reasons
FROM broken_rules
WHERE len(rules) > 0
