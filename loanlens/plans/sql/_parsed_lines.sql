-- Every export line with its unquoted values, which are null if the quoting is broken.
SELECT
    file_id,
    byte_offset,
    line,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ]
    END AS vals
FROM loan_lines
