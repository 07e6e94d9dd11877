-- The book with the copies of a record collapsed, and each loan's month of issue if it is valid.
SELECT DISTINCT
    *,
    CASE WHEN regexp_full_match(issue_date[1:4] || '-' || issue_date[6:7], '[0-9]{4}-(0[1-9]|1[0-2])')
        THEN make_date(issue_date[1:4]::INT, issue_date[6:7]::INT, 1)
    END AS issued
FROM loans
