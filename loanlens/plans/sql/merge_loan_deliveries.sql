SELECT DISTINCT * FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM loan_deliveries)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at) FROM {{_current_deliveries}}
