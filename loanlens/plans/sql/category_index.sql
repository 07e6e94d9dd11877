WITH counts AS (
    SELECT column_name, coalesce(label, '-1') AS value, count(*) AS n
    FROM loans UNPIVOT INCLUDE NULLS (
        label FOR column_name IN ("class", sub_class, work_type, employer_type, industry)
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT - 1 AS value_index
FROM counts
