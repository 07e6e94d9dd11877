WITH verdicts AS (
    SELECT *, prediction = is_default AS is_right FROM {{_last_verdicts}}
)
SELECT
    a.scorecard AS scorecard_a,
    b.scorecard AS scorecard_b,
    count(*) AS n,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg((a.prediction = b.prediction)::INT) AS agreement
FROM verdicts AS a JOIN verdicts AS b ON a.loan_id = b.loan_id AND a.scorecard < b.scorecard
GROUP BY ALL
