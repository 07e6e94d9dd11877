WITH points AS (
    SELECT
        *,
        max(tp) OVER (PARTITION BY scorecard) AS defaults,
        max(fp) OVER (PARTITION BY scorecard) AS others,
        unnest([50, 70, 90]) AS target_percent
    FROM {{roc_curve_points}}
)
SELECT
    scorecard, target_percent, threshold, tp, fp, defaults - tp AS fn, others - fp AS tn, precision, recall
FROM points
WHERE defaults > 0 AND 100 * tp >= target_percent * defaults
QUALIFY row_number() OVER (PARTITION BY scorecard, target_percent ORDER BY threshold DESC) = 1
