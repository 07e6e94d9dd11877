WITH latest AS (
    SELECT * FROM legacy_scores
    QUALIFY row_number() OVER (PARTITION BY scorecard, loan_id ORDER BY scored_at DESC) = 1
), terms AS (
    SELECT DISTINCT
        loan_id,
        year_of_loan,
        round(try_cast(total_loan::VARCHAR AS DECIMAL(38, 22)), 2)::DECIMAL(18, 2) AS principal,
        round(try_cast(monthly_payment::VARCHAR AS DECIMAL(38, 22)), 2)::DECIMAL(18, 2) AS payment
    FROM loans
    WHERE year_of_loan BETWEEN 1 AND 50
        AND total_loan BETWEEN 0.01 AND 1e9
        AND monthly_payment BETWEEN 0.01 AND 1e9
        -- DuckDB may settle a range by the file's statistics, which leave NaN out.
        AND isfinite(total_loan + monthly_payment)
), kept AS (
    SELECT
        scorecard,
        score,
        is_default,
        if(is_default = 1, -principal, year_of_loan * payment * 12 - principal) AS gain
    FROM latest JOIN terms USING (loan_id)
    WHERE isfinite(score) AND is_default IN (0, 1)
), cutoffs AS (
    SELECT
        scorecard,
        score AS cutoff,
        count(*) OVER approved AS n_approved,
        sum(is_default) OVER approved AS n_approved_defaults,
        sum(gain) OVER approved AS profit
    FROM kept
    WINDOW approved AS (PARTITION BY scorecard ORDER BY score)
), best AS (
    SELECT * FROM cutoffs WHERE profit > 0
    QUALIFY row_number() OVER (PARTITION BY scorecard ORDER BY profit DESC, cutoff) = 1
), totals AS (
    SELECT scorecard, count(*) AS n_loans, sum(gain)::DOUBLE AS profit_all FROM kept GROUP BY ALL
)
SELECT
    totals.*,
    cutoff,
    coalesce(n_approved, 0) AS n_approved,
    coalesce(n_approved_defaults, 0)::BIGINT AS n_approved_defaults,
    coalesce(profit, 0)::DOUBLE AS profit
FROM totals LEFT JOIN best USING (scorecard)
