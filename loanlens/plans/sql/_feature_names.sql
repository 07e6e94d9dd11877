-- The features in their order.
SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INT - 1 AS position
FROM (SELECT [
    'total_loan', 'year_of_loan', 'interest', 'monthly_payment', 'work_year', 'house_exist',
    'house_loan_status', 'censor_status', 'marriage', 'offsprings', 'issue_date', 'use',
    'post_code', 'region', 'debt_loan_ratio', 'del_in_18month', 'scoring_low', 'scoring_high',
    'pub_dero_bankrup', 'early_return', 'early_return_amount', 'early_return_amount_3mon',
    'recircle_b', 'recircle_u', 'initial_list_status', 'earlies_credit_mon', 'title',
    'policy_code', 'f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'class', 'sub_class', 'work_type',
    'employer_type', 'industry'
] AS names)
