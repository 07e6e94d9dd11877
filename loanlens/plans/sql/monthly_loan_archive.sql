SELECT
    CASE WHEN regexp_full_match(issue_date[1:4] || '-' || issue_date[6:7], '[0-9]{4}-(0[1-9]|1[0-2])')
        THEN issue_date[1:4] || '-' || issue_date[6:7]
        ELSE 'unknown'
    END AS issue_month,
    count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans,
    min(loan_id) AS min_loan_id,
    max(loan_id) AS max_loan_id
FROM loans
GROUP BY issue_month
