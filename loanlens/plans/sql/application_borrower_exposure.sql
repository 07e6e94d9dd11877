WITH applications AS (
    SELECT DISTINCT loan_id AS application, user_id AS applicant, applied_at FROM loan_applications
), versions AS (
    SELECT DISTINCT loan_id, user_id, total_loan, is_default, delivery_id, changed_at, received_at
    FROM (FROM loans UNION ALL BY NAME FROM loan_deliveries)
), known AS (
    -- Each loan that was ever the applicant's, in the version on hand at the time.
    SELECT application, applicant, versions.*
    FROM applications
    JOIN (SELECT DISTINCT loan_id, user_id AS applicant FROM versions) USING (applicant)
    JOIN versions USING (loan_id)
    WHERE delivery_id IS NULL OR received_at < applied_at
    QUALIFY row_number() OVER (
        PARTITION BY application, loan_id
        ORDER BY changed_at DESC NULLS LAST, delivery_id DESC NULLS LAST
    ) = 1
), sums AS (
    SELECT application, count(*) AS n_loans, count(*) FILTER (is_default = 1) AS n_defaults,
        sum(total_loan) FILTER (total_loan BETWEEN 0.01 AND 1e9) AS principal
    FROM known
    WHERE user_id = applicant
    GROUP BY application
)
SELECT application AS loan_id, applicant AS user_id,
    if(is_placed, coalesce(n_loans, 0), NULL) AS n_loans,
    if(is_placed, coalesce(n_defaults, 0), NULL) AS n_defaults,
    if(is_placed, coalesce(principal, 0), NULL) AS principal
FROM (SELECT *, applicant IS NOT NULL AND applied_at IS NOT NULL AS is_placed FROM applications)
LEFT JOIN sums USING (application)
