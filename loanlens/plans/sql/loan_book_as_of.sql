SELECT * EXCLUDE (delivery_id, changed_at, received_at)
FROM (
    FROM loans
    UNION ALL BY NAME
    FROM loan_deliveries WHERE changed_at IS NULL OR changed_at <= TIMESTAMP '2021-07-01'
)
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC NULLS LAST
) = 1
