WITH instalments AS (
    SELECT "class", monthly_payment, issued + to_months(unnest(range(1, 12 * year_of_loan + 1))::INT) AS due
    FROM {{_distinct_loans}}
    WHERE issued IS NOT NULL
        AND year_of_loan BETWEEN 1 AND 50
        AND isfinite(monthly_payment)
        AND monthly_payment > 0
)
SELECT
    "class",
    year(due)::INT AS due_year,
    month(due)::INT AS due_month,
    count(*) AS n_loans,
    sum(monthly_payment) AS amount_due
FROM instalments
GROUP BY ALL
