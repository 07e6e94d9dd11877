SELECT
    scorecard,
    least(floor(score * 10), 9)::INT AS band,
    count(*) AS n,
    sum(is_default)::BIGINT AS n_defaults,
    avg(score) AS mean_score,
    avg(is_default) AS default_rate,
    avg(pow(score - is_default, 2)) AS brier
FROM {{_usable_scores}}
WHERE score BETWEEN 0 AND 1
GROUP BY ALL
