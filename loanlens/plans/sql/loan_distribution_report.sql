WITH amounts AS (
    SELECT split_part(line, ',', 3) AS amount
    FROM loan_lines
    WHERE split_part(line, ',', 1) <> 'loan_id'
),
floors AS (
    SELECT
        split_part(amount, '.', 1)::BIGINT - regexp_full_match(amount, '-.*\..*[1-9].*')::INT AS whole
    FROM amounts
    WHERE regexp_full_match(amount, '-?[0-9]{1,15}(\.[0-9]+)?')
),
bands AS (
    SELECT whole - (whole % 1000 + 1000) % 1000 AS lo, count(*) AS n FROM floors GROUP BY lo
)
SELECT lo, lo + 1000 AS hi, n, printf('((%d,%d),%d)', lo, lo + 1000, n) AS line FROM bands
