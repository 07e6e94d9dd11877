WITH months AS (
    SELECT
        year(issued) * 12 + month(issued) AS month,
        printf('%04d-%02d', year(issued), month(issued)) AS issue_month,
        count(*) AS n_loans,
        coalesce(sum(total_loan) FILTER (isfinite(total_loan)), 0) AS principal,
        count(*) FILTER (is_default = 1) AS defaults,
        count(*) FILTER (is_default IN (0, 1)) AS labelled
    FROM {{_distinct_loans}}
    WHERE issued IS NOT NULL
    GROUP BY issued
)
SELECT
    issue_month,
    n_loans,
    principal,
    sum(n_loans) OVER (ORDER BY month)::BIGINT AS cumulative_loans,
    defaults / nullif(labelled, 0) AS default_rate,
    sum(defaults) OVER last_year / nullif(sum(labelled) OVER last_year, 0) AS default_rate_12m
FROM months
WINDOW last_year AS (ORDER BY month RANGE 11 PRECEDING)
