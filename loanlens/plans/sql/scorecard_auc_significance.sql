WITH kept AS (
    SELECT * FROM (
        SELECT * FROM legacy_scores
        QUALIFY row_number() OVER (PARTITION BY scorecard, loan_id ORDER BY scored_at DESC) = 1
    )
    WHERE isfinite(score) AND is_default IN (0, 1)
), shared AS (
    SELECT a.scorecard AS scorecard_a, b.scorecard AS scorecard_b, loan_id, is_default,
        a.score AS score_a, b.score AS score_b
    FROM kept a JOIN kept b USING (loan_id, is_default)
    WHERE a.scorecard < b.scorecard
), placements AS (
    -- Every loan against every loan with the other outcome.
    SELECT scorecard_a, scorecard_b, own.is_default,
        avg(1 + (2 * own.is_default - 1) * sign(own.score_a - other.score_a)) / 2 AS under_a,
        avg(1 + (2 * own.is_default - 1) * sign(own.score_b - other.score_b)) / 2 AS under_b
    FROM shared own JOIN shared other USING (scorecard_a, scorecard_b)
    WHERE own.is_default != other.is_default
    GROUP BY scorecard_a, scorecard_b, own.is_default, own.loan_id
)
SELECT scorecard_a, scorecard_b,
    count(*) FILTER (is_default = 1) AS n_defaults,
    count(*) FILTER (is_default = 0) AS n_others,
    avg(under_a) FILTER (is_default = 1) AS auc_a,
    avg(under_b) FILTER (is_default = 1) AS auc_b,
    sqrt(
        var_samp(under_a - under_b) FILTER (is_default = 1) / n_defaults
        + var_samp(under_a - under_b) FILTER (is_default = 0) / n_others
    ) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS is_significant
FROM placements
GROUP BY scorecard_a, scorecard_b
HAVING n_defaults >= 2 AND n_others >= 2
