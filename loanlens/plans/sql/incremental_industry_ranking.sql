WITH places AS (
    SELECT DISTINCT loan_id, industry, true AS before, false AS after FROM loans
    UNION ALL
    SELECT loan_id, industry, false, true FROM {{merge_loan_deliveries}}
),
stays AS (
    SELECT industry, bool_or(before) AS before, bool_or(after) AS after
    FROM places
    GROUP BY loan_id, industry
)
SELECT
    row_number() OVER (ORDER BY count(*) FILTER (after) DESC, industry NULLS LAST) AS rank,
    industry,
    count(*) FILTER (before) AS n_before,
    count(*) FILTER (after AND NOT before) AS n_in,
    count(*) FILTER (before AND NOT after) AS n_out,
    count(*) FILTER (after) AS n_after
FROM stays
GROUP BY industry
