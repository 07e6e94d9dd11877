WITH dated AS (
    SELECT *, year(issued) * 12 + month(issued) AS month
    FROM {{_distinct_loans}}
    WHERE user_id IS NOT NULL AND issued IS NOT NULL
)
SELECT
    loan_id,
    user_id,
    count(*) OVER earlier AS n_earlier,
    count(*) FILTER (is_default = 1) OVER earlier AS n_earlier_defaults,
    coalesce(sum(total_loan) FILTER (isfinite(total_loan)) OVER earlier, 0) AS earlier_principal,
    (month - max(month) OVER earlier)::INT AS months_since_last
FROM dated
WINDOW earlier AS (PARTITION BY user_id ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
