SELECT
    status_column,
    work_year AS tenure_years,
    status,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY status_column, work_year) AS share
FROM {{_recoded_records}}
UNPIVOT INCLUDE NULLS (status FOR status_column IN (censor_status, house_loan_status))
WHERE NOT is_application
GROUP BY status_column, work_year, status
