WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY scorecard, industry ORDER BY score)
            + (count(*) OVER (PARTITION BY scorecard, industry, score) - 1) / 2 AS mid_rank
    FROM {{_last_verdicts}}
    LEFT JOIN (SELECT DISTINCT loan_id, industry FROM loans) USING (loan_id)
    WHERE isfinite(score)
)
SELECT
    scorecard,
    industry,
    count(*) FILTER (is_default = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_default = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_default = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_default = 1 AND prediction = 0) AS fn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / count(*) AS accuracy,
    (sum(mid_rank * is_default) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
FROM ranked
GROUP BY scorecard, industry
