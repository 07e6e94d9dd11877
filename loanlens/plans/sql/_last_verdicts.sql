-- Each scorecard's latest row on each loan, if its prediction and outcome are usable.
SELECT *
FROM (
    SELECT *
    FROM legacy_scores
    QUALIFY row_number() OVER (PARTITION BY scorecard, loan_id ORDER BY scored_at DESC) = 1
)
WHERE prediction IN (0, 1) AND is_default IN (0, 1)
