WITH counted AS (
    SELECT *, count(*) AS n_rows FROM loans GROUP BY ALL
),
recoded AS (
    SELECT DISTINCT loan_id, work_year AS years, issue_date AS issued, earlies_credit_mon AS history
    FROM {{recode_tenure_and_dates}}
),
verdicts AS (
    SELECT
        loan_id,
        n_rows,
        n_rows > 1 AS repeated,
        user_id IS NULL AS missing_user,
        (isfinite(total_loan) AND total_loan > 0) IS NOT TRUE AS bad_amount,
        (year_of_loan > 0 AND isfinite(monthly_payment) AND monthly_payment > 0) IS NOT TRUE AS bad_terms,
        work_year IS NOT NULL AND years IS NULL AS unknown_tenure,
        issued IS NULL AS bad_issue_date,
        history IS NULL AS bad_credit_month,
        (is_default IN (0, 1)) IS NOT TRUE AS bad_label
    FROM counted JOIN recoded USING (loan_id)
)
SELECT loan_id, rule, n_rows
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (loan_id, n_rows)) INTO NAME rule VALUE broken)
WHERE broken
