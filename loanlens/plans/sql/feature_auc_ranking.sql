WITH cells AS (
    SELECT is_default, generate_subscripts(features, 1)::INT - 1 AS position, unnest(features) AS value
    FROM {{prepare_features}}
    WHERE is_default IN (0, 1)
),
ranked AS (
    SELECT
        *,
        2 * rank() OVER (PARTITION BY position ORDER BY value)
            + count(*) OVER (PARTITION BY position, value) - 1 AS twice_mid_rank
    FROM cells
),
sums AS (
    SELECT
        position,
        count(DISTINCT value) AS n_distinct,
        sum(is_default) * sum(1 - is_default) AS pairs,
        sum(twice_mid_rank * is_default) - sum(is_default) * (sum(is_default) + 1) AS half_wins
    FROM ranked
    GROUP BY position
)
SELECT
    feature,
    position,
    coalesce(n_distinct, 0) AS n_distinct,
    half_wins / nullif(2 * pairs, 0) AS auc,
    row_number() OVER (ORDER BY abs(half_wins - pairs) DESC, position)::INT AS rank
FROM {{_feature_names}} LEFT JOIN sums USING (position)
