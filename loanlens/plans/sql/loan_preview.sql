SELECT DISTINCT * FROM loans ORDER BY loan_id LIMIT 20
