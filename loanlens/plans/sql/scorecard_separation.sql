WITH points AS (
    SELECT
        *,
        max(tp) OVER whole AS n_defaults,
        max(fp) OVER whole AS n_others,
        tp - lag(tp, 1, 0) OVER (whole ORDER BY threshold DESC) AS newly_caught
    FROM {{roc_curve_points}}
    WINDOW whole AS (PARTITION BY scorecard)
),
measured AS (
    SELECT *, tp / n_defaults - fp / n_others AS gap, 2 * tp / (tp + fp + n_defaults) AS f1
    FROM points
    WHERE n_defaults > 0 AND n_others > 0
)
SELECT
    scorecard,
    max(gap) AS ks,
    first(threshold ORDER BY gap DESC, threshold DESC) AS ks_threshold,
    max(f1) AS best_f1,
    first(threshold ORDER BY f1 DESC, threshold DESC) AS f1_threshold,
    sum(newly_caught / n_defaults * precision) AS average_precision
FROM measured
GROUP BY scorecard
