WITH numbering AS (
    SELECT column_name, list(value ORDER BY value_index) AS known
    FROM {{category_index}}
    GROUP BY column_name
),
known AS (
    SELECT
        first(known) FILTER (column_name = 'class') AS known_class,
        first(known) FILTER (column_name = 'sub_class') AS known_sub_class,
        first(known) FILTER (column_name = 'work_type') AS known_work_type,
        first(known) FILTER (column_name = 'employer_type') AS known_employer_type,
        first(known) FILTER (column_name = 'industry') AS known_industry
    FROM numbering
)
SELECT
    loan_id,
    [(slot = coalesce("class", '-1'))::DOUBLE FOR slot IN known_class]
        AS class_onehot,
    [(slot = coalesce(sub_class, '-1'))::DOUBLE FOR slot IN known_sub_class]
        AS sub_class_onehot,
    [(slot = coalesce(work_type, '-1'))::DOUBLE FOR slot IN known_work_type]
        AS work_type_onehot,
    [(slot = coalesce(employer_type, '-1'))::DOUBLE FOR slot IN known_employer_type]
        AS employer_type_onehot,
    [(slot = coalesce(industry, '-1'))::DOUBLE FOR slot IN known_industry]
        AS industry_onehot
FROM loans JOIN known ON true
