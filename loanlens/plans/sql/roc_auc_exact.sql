-- The rank-sum form of the area, in which tied scores share their mean rank.
WITH ranked AS (
    SELECT
        scorecard,
        is_default,
        rank() OVER (PARTITION BY scorecard ORDER BY score)
            + (count(*) OVER (PARTITION BY scorecard, score) - 1) / 2 AS mid_rank
    FROM {{_usable_scores}}
)
SELECT
    scorecard,
    count(*) FILTER (is_default = 1) AS n_defaults,
    count(*) FILTER (is_default = 0) AS n_others,
    (sum(mid_rank * is_default) - n_defaults * (n_defaults + 1) / 2)
        / nullif(n_defaults * n_others, 0) AS auc
FROM (SELECT DISTINCT scorecard FROM legacy_scores) LEFT JOIN ranked USING (scorecard)
GROUP BY scorecard
