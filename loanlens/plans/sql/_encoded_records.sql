-- The loans and the applications with their features, both under the numbering of the loans.
WITH numbering AS (
    SELECT column_name, list(value ORDER BY value_index) AS known
    FROM {{category_index}}
    GROUP BY column_name
),
known AS (
    SELECT
        coalesce(first(known) FILTER (column_name = 'class'), []) AS known_class,
        coalesce(first(known) FILTER (column_name = 'sub_class'), []) AS known_sub_class,
        coalesce(first(known) FILTER (column_name = 'work_type'), []) AS known_work_type,
        coalesce(first(known) FILTER (column_name = 'employer_type'), []) AS known_employer_type,
        coalesce(first(known) FILTER (column_name = 'industry'), []) AS known_industry
    FROM numbering
),
indexed AS (
    SELECT
        *,
        list_position(known_class, coalesce("class", '-1')) - 1 AS class_index,
        list_position(known_sub_class, coalesce(sub_class, '-1')) - 1 AS sub_class_index,
        list_position(known_work_type, coalesce(work_type, '-1')) - 1 AS work_type_index,
        list_position(known_employer_type, coalesce(employer_type, '-1')) - 1 AS employer_type_index,
        list_position(known_industry, coalesce(industry, '-1')) - 1 AS industry_index
    FROM {{_recoded_records}} JOIN known ON true
)
SELECT
    is_application,
    loan_id,
    is_default,
    [CASE WHEN isfinite(value) THEN value ELSE -1 END FOR value IN [
        total_loan, year_of_loan, interest, monthly_payment, work_year, house_exist,
        house_loan_status, censor_status, marriage, offsprings, issue_date, "use", post_code,
        region, debt_loan_ratio, del_in_18month, scoring_low, scoring_high, pub_dero_bankrup,
        early_return, early_return_amount, early_return_amount_3mon, recircle_b, recircle_u,
        initial_list_status, earlies_credit_mon, title, policy_code, f0, f1, f2, f3, f4, f5,
        coalesce(class_index, len(known_class)),
        coalesce(sub_class_index, len(known_sub_class)),
        coalesce(work_type_index, len(known_work_type)),
        coalesce(employer_type_index, len(known_employer_type)),
        coalesce(industry_index, len(known_industry))
    ]::DOUBLE[]] AS features,
    (5 - list_count([
        class_index, sub_class_index, work_type_index, employer_type_index, industry_index
    ]))::INT AS n_unseen
FROM indexed
