WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE text
),
declared AS (
    SELECT column_name, column_type FROM (DESCRIBE loans)
),
present AS (
    SELECT
        column_name,
        CASE WHEN column_type = 'DOUBLE' AND try_cast(text AS DOUBLE) = 0 THEN '0' ELSE text END AS text,
        CASE WHEN column_type IN ('INTEGER', 'DOUBLE') THEN text::DOUBLE END AS number,
        CASE WHEN column_type = 'VARCHAR' THEN length(text)::INT END AS n_characters
    FROM cells JOIN declared USING (column_name)
    WHERE column_type <> 'DOUBLE' OR isfinite(try_cast(text AS DOUBLE))
)
SELECT
    column_name,
    (SELECT count(*) FROM loans) AS n_rows,
    (SELECT count(*) FROM loans) - count(text) AS n_missing,
    count(DISTINCT text) AS n_distinct,
    min(number) AS min,
    max(number) AS max,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    max(n_characters) AS max_length
FROM declared LEFT JOIN present USING (column_name)
GROUP BY column_name
