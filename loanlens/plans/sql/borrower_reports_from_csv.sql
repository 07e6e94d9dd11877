WITH accepted AS {{ingest_loan_files}}
SELECT 'employer_share' AS report, employer_type, count(*) / sum(count(*)) OVER () AS share
FROM accepted
GROUP BY employer_type
UNION ALL BY NAME
SELECT 'interest_owed' AS report, user_id, year_of_loan * monthly_payment * 12 - total_loan AS total_money
FROM accepted
UNION ALL BY NAME
SELECT
    'long_tenure' AS report,
    user_id,
    censor_status,
    5 + list_position(['6 years', '7 years', '8 years', '9 years', '10+ years'], work_year) AS work_year
FROM accepted
WHERE accepted.work_year NOT IN ('< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years')
