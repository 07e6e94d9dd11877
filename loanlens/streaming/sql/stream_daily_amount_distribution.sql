SELECT
    applied_at::DATE AS applied_on,
    floor(total_loan / 1000)::BIGINT * 1000 AS lo,
    lo + 1000 AS hi,
    count(DISTINCT loan_id) AS n
FROM loan_applications
WHERE isfinite(total_loan) AND abs(total_loan) < 1e15
GROUP BY applied_on, lo
