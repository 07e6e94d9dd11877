SELECT
    grouping("class", industry, employer_type)::INT AS level,
    "class",
    industry,
    employer_type,
    count(*) AS n_loans,
    count(DISTINCT user_id) AS n_borrowers,
    sum(total_loan) FILTER (isfinite(total_loan)) AS principal,
    avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate
FROM {{_distinct_loans}}
GROUP BY CUBE ("class", industry, employer_type)
HAVING count(*) > 0
