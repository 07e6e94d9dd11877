WITH borrowers AS (
    SELECT
        first(employer_type ORDER BY loan_id DESC) AS employer_type,
        count(DISTINCT employer_type) > 1 AS changed
    FROM loans
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    employer_type,
    count(*) AS n_borrowers,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (changed) AS n_changed
FROM borrowers
GROUP BY employer_type
