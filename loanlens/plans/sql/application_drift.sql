WITH records AS (
    SELECT DISTINCT false AS is_new, * FROM loans
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_new, * FROM loan_applications
),
banded AS (
    SELECT
        is_new, "class", sub_class, work_type, employer_type, industry, work_year,
        CASE WHEN isfinite(total_loan) AND abs(total_loan) < 1e15
            THEN (floor(total_loan / 1000)::BIGINT * 1000)::VARCHAR
        END AS total_loan
    FROM records
),
counts AS (
    SELECT column_name, value, count(*) FILTER (NOT is_new) AS n_book, count(*) FILTER (is_new) AS n_new
    FROM banded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        "class", sub_class, work_type, employer_type, industry, work_year, total_loan
    ))
    GROUP BY column_name, value
),
shares AS (
    SELECT
        *,
        n_book / greatest(sum(n_book) OVER (PARTITION BY column_name), 1) AS share_book,
        n_new / greatest(sum(n_new) OVER (PARTITION BY column_name), 1) AS share_new
    FROM counts
)
SELECT *, sum(abs(share_book - share_new)) OVER (PARTITION BY column_name) / 2 AS distance FROM shares
