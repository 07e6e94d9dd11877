WITH placed AS (
    SELECT
        *,
        1 + 10 * (rank() OVER (PARTITION BY scorecard ORDER BY score DESC) - 1)
            // count(*) OVER (PARTITION BY scorecard) AS decile
    FROM {{_usable_scores}}
),
deciles AS (
    SELECT
        scorecard,
        decile::INT AS decile,
        count(*) AS n,
        sum(is_default)::BIGINT AS n_defaults,
        min(score) AS min_score,
        max(score) AS max_score
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    (n_defaults / n) / nullif(sum(n_defaults) OVER whole / sum(n) OVER whole, 0) AS lift,
    sum(n_defaults) OVER (whole ORDER BY decile) / nullif(sum(n_defaults) OVER whole, 0) AS captured
FROM deciles
WINDOW whole AS (PARTITION BY scorecard)
