SELECT floor(total_loan / 1000)::BIGINT * 1000 AS lo, lo + 1000 AS hi, count(*) AS n
FROM loans
WHERE isfinite(total_loan) AND abs(total_loan) < 1e15
GROUP BY lo
