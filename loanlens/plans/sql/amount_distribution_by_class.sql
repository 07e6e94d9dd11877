WITH bands AS (
    SELECT
        "class",
        floor(total_loan / 1000)::BIGINT * 1000 AS lo,
        count(*) AS n,
        avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate
    FROM loans
    WHERE isfinite(total_loan) AND abs(total_loan) < 1e15
    GROUP BY ALL
)
SELECT
    "class",
    lo,
    lo + 1000 AS hi,
    n,
    n / sum(n) OVER grade AS share,
    sum(n) OVER (grade ORDER BY lo) / sum(n) OVER grade AS cumulative_share,
    default_rate
FROM bands
WINDOW grade AS (PARTITION BY "class")
