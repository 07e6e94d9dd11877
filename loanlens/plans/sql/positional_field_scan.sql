SELECT
    file_id,
    byte_offset,
    len(fields)::INT AS n_fields,
    nullif(fields[1], '') AS loan_id,
    nullif(fields[3], '') AS total_loan,
    nullif(fields[11], '') AS industry,
    nullif(fields[42], '') AS is_default
FROM (SELECT *, string_split(line, ',') AS fields FROM loan_lines)
WHERE fields[1] <> 'loan_id'
