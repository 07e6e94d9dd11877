SELECT
    loan_id,
    user_id,
    censor_status,
    5 + list_position(['6 years', '7 years', '8 years', '9 years', '10+ years'], work_year) AS work_year
FROM loans
WHERE loans.work_year NOT IN ('< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years')
