WITH cells AS (
    SELECT is_default, generate_subscripts(features, 1)::INT - 1 AS position, unnest(features) AS value
    FROM {{prepare_features}}
    WHERE is_default IN (0, 1)
),
placed AS (
    SELECT
        *,
        1 + 10 * (rank() OVER (PARTITION BY position ORDER BY value DESC) - 1)
            // count(*) OVER (PARTITION BY position) AS band
    FROM cells
),
bands AS (
    SELECT
        position,
        band::INT AS band,
        min(value) AS min_value,
        max(value) AS max_value,
        count(*) AS n,
        sum(is_default)::BIGINT AS n_defaults
    FROM placed
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (2 * n_defaults + 1) / sum(2 * n_defaults + 1) OVER own AS of_defaults,
        (2 * (n - n_defaults) + 1) / sum(2 * (n - n_defaults) + 1) OVER own AS of_others
    FROM bands
    WINDOW own AS (PARTITION BY position)
)
SELECT
    * EXCLUDE (of_defaults, of_others),
    ln(of_defaults / of_others) AS weight_of_evidence,
    sum((of_defaults - of_others) * ln(of_defaults / of_others)) OVER (PARTITION BY position)
        AS information_value
FROM {{_feature_names}} JOIN shares USING (position)
