-- Every export line with the reason why it is rejected, which is null if it is accepted.
WITH declared AS (
    SELECT list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE loans)
),
checked AS (
    SELECT
        lines.*,
        (SELECT names FROM declared)[list_position(
            [
                pair[1] = '' OR CASE pair[2]
                    WHEN 'INTEGER' THEN regexp_full_match(pair[1], '-?[0-9]+')
                        AND try_cast(pair[1] AS INT) IS NOT NULL
                    WHEN 'BIGINT' THEN regexp_full_match(pair[1], '-?[0-9]+')
                        AND try_cast(pair[1] AS BIGINT) IS NOT NULL
                    WHEN 'DOUBLE' THEN regexp_full_match(pair[1], '-?[0-9]+(\.[0-9]+)?')
                        AND coalesce(isfinite(try_cast(pair[1] AS DOUBLE)), false)
                    ELSE true
                END
                FOR pair IN list_zip(vals, (SELECT types FROM declared))
            ],
            false
        )] AS misfit
    FROM {{_parsed_lines}} AS lines
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN split_part(line, ',', 1) = 'loan_id' THEN 'header'
        WHEN vals IS NULL THEN 'quoting'
        WHEN len(vals) <> 42 THEN 'field_count'
        WHEN vals[1] = '' THEN 'missing_id'
        WHEN misfit IS NOT NULL THEN 'bad_value'
    END AS reason
FROM checked
