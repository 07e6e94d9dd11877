SELECT loan_id, work_year, issue_date, earlies_credit_mon
FROM {{_recoded_records}}
WHERE NOT is_application
