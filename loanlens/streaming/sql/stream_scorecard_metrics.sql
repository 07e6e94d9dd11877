WITH placed AS (
    SELECT *, date_trunc('week', scored_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM legacy_scores)
    WHERE prediction IN (0, 1) AND is_default IN (0, 1)
)
SELECT
    scorecard,
    window_start,
    count(*) FILTER (is_default = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_default = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_default = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_default = 1 AND prediction = 0) AS fn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / count(*) AS accuracy
FROM placed
GROUP BY scorecard, window_start
