WITH industries AS (
    SELECT string_split(line, ',')[11] AS industry FROM loan_lines WHERE byte_offset <> 0
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, industry) AS rank,
    industry,
    count(*) AS n,
    industry || ' ' || count(*) AS line
FROM industries
WHERE industry IS NOT NULL
GROUP BY industry
