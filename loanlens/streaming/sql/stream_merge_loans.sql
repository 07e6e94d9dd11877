SELECT * EXCLUDE (changed_at, received_at, delivery_id, n_deliveries), delivery_id, n_deliveries
FROM {{_current_deliveries}}
JOIN (
    SELECT loan_id, count(DISTINCT delivery_id) AS n_deliveries FROM loan_deliveries GROUP BY loan_id
) USING (loan_id)
