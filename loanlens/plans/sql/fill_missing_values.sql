SELECT
    coalesce(loan_id, -1) AS loan_id,
    coalesce(user_id, -1) AS user_id,
    CASE WHEN NOT isnan(total_loan) THEN total_loan ELSE -1 END AS total_loan,
    coalesce(year_of_loan, -1) AS year_of_loan,
    CASE WHEN NOT isnan(interest) THEN interest ELSE -1 END AS interest,
    CASE WHEN NOT isnan(monthly_payment) THEN monthly_payment ELSE -1 END AS monthly_payment,
    coalesce("class", '-1') AS "class",
    coalesce(sub_class, '-1') AS sub_class,
    coalesce(work_type, '-1') AS work_type,
    coalesce(employer_type, '-1') AS employer_type,
    coalesce(industry, '-1') AS industry,
    coalesce(work_year, '-1') AS work_year,
    coalesce(house_exist, -1) AS house_exist,
    coalesce(house_loan_status, -1) AS house_loan_status,
    coalesce(censor_status, -1) AS censor_status,
    coalesce(marriage, -1) AS marriage,
    coalesce(offsprings, -1) AS offsprings,
    coalesce(issue_date, '-1') AS issue_date,
    coalesce("use", -1) AS "use",
    CASE WHEN NOT isnan(post_code) THEN post_code ELSE -1 END AS post_code,
    coalesce(region, -1) AS region,
    CASE WHEN NOT isnan(debt_loan_ratio) THEN debt_loan_ratio ELSE -1 END AS debt_loan_ratio,
    CASE WHEN NOT isnan(del_in_18month) THEN del_in_18month ELSE -1 END AS del_in_18month,
    CASE WHEN NOT isnan(scoring_low) THEN scoring_low ELSE -1 END AS scoring_low,
    CASE WHEN NOT isnan(scoring_high) THEN scoring_high ELSE -1 END AS scoring_high,
    CASE WHEN NOT isnan(pub_dero_bankrup) THEN pub_dero_bankrup ELSE -1 END AS pub_dero_bankrup,
    CASE WHEN NOT isnan(early_return) THEN early_return ELSE -1 END AS early_return,
    CASE WHEN NOT isnan(early_return_amount) THEN early_return_amount ELSE -1 END AS early_return_amount,
    CASE WHEN NOT isnan(early_return_amount_3mon) THEN early_return_amount_3mon ELSE -1 END AS early_return_amount_3mon,
    CASE WHEN NOT isnan(recircle_b) THEN recircle_b ELSE -1 END AS recircle_b,
    CASE WHEN NOT isnan(recircle_u) THEN recircle_u ELSE -1 END AS recircle_u,
    coalesce(initial_list_status, -1) AS initial_list_status,
    coalesce(earlies_credit_mon, '-1') AS earlies_credit_mon,
    CASE WHEN NOT isnan(title) THEN title ELSE -1 END AS title,
    CASE WHEN NOT isnan(policy_code) THEN policy_code ELSE -1 END AS policy_code,
    CASE WHEN NOT isnan(f0) THEN f0 ELSE -1 END AS f0,
    CASE WHEN NOT isnan(f1) THEN f1 ELSE -1 END AS f1,
    CASE WHEN NOT isnan(f2) THEN f2 ELSE -1 END AS f2,
    CASE WHEN NOT isnan(f3) THEN f3 ELSE -1 END AS f3,
    CASE WHEN NOT isnan(f4) THEN f4 ELSE -1 END AS f4,
    CASE WHEN NOT isnan(f5) THEN f5 ELSE -1 END AS f5,
    coalesce(is_default, -1) AS is_default
FROM loans
