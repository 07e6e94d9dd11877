SELECT
    delivery_id,
    scorecard,
    reports.loan_id,
    score,
    prediction,
    ((epoch_us(changed_at) - epoch_us(scored_at)) // 86400000000)::INT AS lead_days
FROM loan_deliveries AS reports
JOIN legacy_scores AS scores
    ON scores.loan_id = reports.loan_id
    AND scored_at BETWEEN changed_at - INTERVAL 2160 HOURS AND changed_at
WHERE reports.is_default = 1
QUALIFY row_number() OVER (PARTITION BY delivery_id, scorecard ORDER BY scored_at DESC) = 1
