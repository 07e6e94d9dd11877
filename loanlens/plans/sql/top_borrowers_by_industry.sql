WITH borrowers AS (
    SELECT industry, user_id, count(*) AS n_loans, sum(total_loan::DECIMAL(15, 2)) AS amount
    FROM {{_distinct_loans}}
    WHERE user_id IS NOT NULL AND isfinite(total_loan) AND total_loan > 0 AND total_loan < 1e12
    GROUP BY industry, user_id
)
SELECT
    industry,
    row_number() OVER (PARTITION BY industry ORDER BY amount DESC, user_id)::INT AS rank,
    user_id,
    n_loans,
    amount::DOUBLE AS principal,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY industry), 0)::DOUBLE AS share
FROM borrowers
QUALIFY rank <= 10
