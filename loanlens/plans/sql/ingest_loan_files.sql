SELECT
    file_id,
    byte_offset,
    nullif(vals[1], '')::BIGINT AS loan_id,
    nullif(vals[2], '')::BIGINT AS user_id,
    nullif(vals[3], '')::DOUBLE AS total_loan,
    nullif(vals[4], '')::INT AS year_of_loan,
    nullif(vals[5], '')::DOUBLE AS interest,
    nullif(vals[6], '')::DOUBLE AS monthly_payment,
    nullif(vals[7], '') AS "class",
    nullif(vals[8], '') AS sub_class,
    nullif(vals[9], '') AS work_type,
    nullif(vals[10], '') AS employer_type,
    nullif(vals[11], '') AS industry,
    nullif(vals[12], '') AS work_year,
    nullif(vals[13], '')::INT AS house_exist,
    nullif(vals[14], '')::INT AS house_loan_status,
    nullif(vals[15], '')::INT AS censor_status,
    nullif(vals[16], '')::INT AS marriage,
    nullif(vals[17], '')::INT AS offsprings,
    nullif(vals[18], '') AS issue_date,
    nullif(vals[19], '')::INT AS "use",
    nullif(vals[20], '')::DOUBLE AS post_code,
    nullif(vals[21], '')::INT AS region,
    nullif(vals[22], '')::DOUBLE AS debt_loan_ratio,
    nullif(vals[23], '')::DOUBLE AS del_in_18month,
    nullif(vals[24], '')::DOUBLE AS scoring_low,
    nullif(vals[25], '')::DOUBLE AS scoring_high,
    nullif(vals[26], '')::DOUBLE AS pub_dero_bankrup,
    nullif(vals[27], '')::DOUBLE AS early_return,
    nullif(vals[28], '')::DOUBLE AS early_return_amount,
    nullif(vals[29], '')::DOUBLE AS early_return_amount_3mon,
    nullif(vals[30], '')::DOUBLE AS recircle_b,
    nullif(vals[31], '')::DOUBLE AS recircle_u,
    nullif(vals[32], '')::INT AS initial_list_status,
    nullif(vals[33], '') AS earlies_credit_mon,
    nullif(vals[34], '')::DOUBLE AS title,
    nullif(vals[35], '')::DOUBLE AS policy_code,
    nullif(vals[36], '')::DOUBLE AS f0,
    nullif(vals[37], '')::DOUBLE AS f1,
    nullif(vals[38], '')::DOUBLE AS f2,
    nullif(vals[39], '')::DOUBLE AS f3,
    nullif(vals[40], '')::DOUBLE AS f4,
    nullif(vals[41], '')::DOUBLE AS f5,
    nullif(vals[42], '')::INT AS is_default
FROM {{_judged_lines}}
WHERE reason IS NULL
