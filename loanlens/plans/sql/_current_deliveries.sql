-- The current version of every delivered loan.
SELECT *
FROM loan_deliveries
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC
) = 1
