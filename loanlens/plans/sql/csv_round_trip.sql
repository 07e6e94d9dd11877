SELECT
    loan_id,
    user_id,
    printf('%.6f', total_loan)::DOUBLE AS total_loan,
    year_of_loan,
    printf('%.6f', interest)::DOUBLE AS interest,
    printf('%.6f', monthly_payment)::DOUBLE AS monthly_payment,
    nullif("class", '') AS "class",
    nullif(sub_class, '') AS sub_class,
    nullif(work_type, '') AS work_type,
    nullif(employer_type, '') AS employer_type,
    nullif(industry, '') AS industry,
    nullif(work_year, '') AS work_year,
    house_exist,
    house_loan_status,
    censor_status,
    marriage,
    offsprings,
    nullif(issue_date, '') AS issue_date,
    "use",
    printf('%.6f', post_code)::DOUBLE AS post_code,
    region,
    printf('%.6f', debt_loan_ratio)::DOUBLE AS debt_loan_ratio,
    printf('%.6f', del_in_18month)::DOUBLE AS del_in_18month,
    printf('%.6f', scoring_low)::DOUBLE AS scoring_low,
    printf('%.6f', scoring_high)::DOUBLE AS scoring_high,
    printf('%.6f', pub_dero_bankrup)::DOUBLE AS pub_dero_bankrup,
    printf('%.6f', early_return)::DOUBLE AS early_return,
    printf('%.6f', early_return_amount)::DOUBLE AS early_return_amount,
    printf('%.6f', early_return_amount_3mon)::DOUBLE AS early_return_amount_3mon,
    printf('%.6f', recircle_b)::DOUBLE AS recircle_b,
    printf('%.6f', recircle_u)::DOUBLE AS recircle_u,
    initial_list_status,
    nullif(earlies_credit_mon, '') AS earlies_credit_mon,
    printf('%.6f', title)::DOUBLE AS title,
    printf('%.6f', policy_code)::DOUBLE AS policy_code,
    printf('%.6f', f0)::DOUBLE AS f0,
    printf('%.6f', f1)::DOUBLE AS f1,
    printf('%.6f', f2)::DOUBLE AS f2,
    printf('%.6f', f3)::DOUBLE AS f3,
    printf('%.6f', f4)::DOUBLE AS f4,
    printf('%.6f', f5)::DOUBLE AS f5,
    is_default
FROM loans
