SELECT
    user_id,
    count(*) AS n_loans,
    count(*) FILTER (isfinite(owed)) AS n_priced,
    sum(total_loan) FILTER (isfinite(owed)) AS principal,
    sum(owed) FILTER (isfinite(owed)) AS total_money
FROM (SELECT DISTINCT *, year_of_loan * monthly_payment * 12 - total_loan AS owed FROM loans)
WHERE user_id IS NOT NULL
GROUP BY user_id
