WITH cells AS (
    SELECT
        file_id,
        byte_offset,
        vals[1] = 'loan_id' AS in_header,
        generate_subscripts(vals, 1)::INT - 1 AS position,
        unnest(vals) AS value
    FROM {{_parsed_lines}}
    WHERE len(vals) = 42
),
names AS (
    SELECT file_id, position, nullif(value, '') AS column_name
    FROM cells
    WHERE in_header AND byte_offset = 0
),
types AS (
    SELECT
        file_id,
        position,
        count(*) AS n_values,
        CASE
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL)
                THEN 'int'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    WHERE NOT in_header AND value <> ''
    GROUP BY file_id, position
)
SELECT
    file_id,
    position,
    column_name,
    coalesce(n_values, 0) AS n_values,
    coalesce(inferred_type, 'empty') AS inferred_type
FROM (SELECT file_id, unnest(range(42))::INT AS position FROM (SELECT DISTINCT file_id FROM loan_lines))
LEFT JOIN names USING (file_id, position)
LEFT JOIN types USING (file_id, position)
