WITH variables AS (
    SELECT * FROM {{_feature_names}} UNION ALL SELECT 'is_default', 39
),
labelled AS (
    SELECT list_append(features, is_default) AS vals FROM {{prepare_features}} WHERE is_default IN (0, 1)
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(vals) AS n,
    nullif(corr(vals[a.position + 1], vals[b.position + 1]), 'NaN'::DOUBLE) AS correlation
FROM variables AS a
JOIN variables AS b ON a.position < b.position
LEFT JOIN labelled ON true
GROUP BY ALL
