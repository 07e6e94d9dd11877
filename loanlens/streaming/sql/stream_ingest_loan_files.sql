SELECT
    file_id,
    count(*) AS n_lines,
    count(loan_id) AS n_accepted,
    count(*) - count(loan_id) AS n_rejected,
    count(DISTINCT loan_id) AS n_loans,
    coalesce(sum(total_loan), 0) AS principal
FROM loan_lines LEFT JOIN {{ingest_loan_files}} USING (file_id, byte_offset)
GROUP BY file_id
