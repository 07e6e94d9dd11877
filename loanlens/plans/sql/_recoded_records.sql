-- The loans and the applications with tenure and dates as numbers.
WITH records AS (
    SELECT false AS is_application, * FROM loans
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_application, * EXCLUDE (applied_at) FROM loan_applications
)
SELECT * REPLACE (
    CASE
        WHEN work_year = '< 1 year' THEN 0
        WHEN work_year = '1 year' THEN 1
        WHEN regexp_full_match(work_year, '[2-9] years') THEN work_year[1]::INT
        WHEN work_year = '10+ years' THEN 10
    END AS work_year,
    CASE
        WHEN issue_date IS NULL OR issue_date = '-1' THEN 0
        WHEN regexp_full_match(issue_date[1:4] || issue_date[6:7], '[0-9]{6}')
            THEN (issue_date[1:4]::INT - 2000) * 12 + issue_date[6:7]::INT
    END AS issue_date,
    CASE
        WHEN earlies_credit_mon IS NULL OR earlies_credit_mon = '-1' THEN 0
        WHEN regexp_full_match(right(earlies_credit_mon, 4), '[0-9]{4}')
            THEN (2021 - right(earlies_credit_mon, 4)::INT) * 12 + 12 - coalesce(list_position(
                ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov'],
                left(earlies_credit_mon, 3)
            ), 12)
    END AS earlies_credit_mon
)
FROM records
