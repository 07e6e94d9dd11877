SELECT
    scorecard,
    count(*) AS n,
    count(*) FILTER (is_default = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_default = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_default = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_default = 1 AND prediction = 0) AS fn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    count(*) FILTER (is_default = prediction) / count(*) AS accuracy
FROM legacy_scores
GROUP BY scorecard
