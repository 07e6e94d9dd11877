SELECT
    booked.class AS class_before,
    merged.class AS class_after,
    count(*) AS n_loans,
    count(merged.delivery_id) AS n_corrected,
    count(*) / sum(count(*)) OVER (PARTITION BY booked.class) AS share
FROM {{_distinct_loans}} AS booked JOIN {{merge_loan_deliveries}} AS merged USING (loan_id)
GROUP BY booked.class, merged.class
