WITH opened AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(right(earlies_credit_mon, 4), '[0-9]{4}') THEN make_date(
            right(earlies_credit_mon, 4)::INT,
            list_position(
                ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                left(earlies_credit_mon, 3)
            ),
            1
        ) END AS first_credit
    FROM {{_distinct_loans}}
)
SELECT
    floor(date_diff('month', first_credit, issued) / 12)::INT AS credit_years,
    count(*) AS n_loans,
    count(*) FILTER (is_default IN (0, 1)) AS n_labelled,
    avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate
FROM opened
GROUP BY credit_years
