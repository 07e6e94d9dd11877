SELECT DISTINCT
    scorecard,
    score AS threshold,
    sum(is_default) OVER flagged::BIGINT AS tp,
    sum(1 - is_default) OVER flagged::BIGINT AS fp,
    sum(is_default) OVER flagged / greatest(sum(is_default) OVER whole, 1) AS recall,
    sum(1 - is_default) OVER flagged / greatest(sum(1 - is_default) OVER whole, 1) AS false_positive_rate,
    sum(is_default) OVER flagged / count(*) OVER flagged AS precision
FROM {{_usable_scores}}
WINDOW whole AS (PARTITION BY scorecard), flagged AS (PARTITION BY scorecard ORDER BY score DESC)
