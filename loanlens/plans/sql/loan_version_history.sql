WITH versions AS (
    SELECT DISTINCT *, NULL::BIGINT AS delivery_id, NULL::TIMESTAMP AS valid_from FROM loans
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (changed_at, received_at), changed_at AS valid_from
    FROM loan_deliveries
), cells AS (
    -- Adding 0 turns -0 into 0, so that values are equal exactly if their texts are.
    SELECT loan_id, delivery_id, valid_from, name,
        CASE WHEN column_type = 'DOUBLE' THEN (value::DOUBLE + 0.0::DOUBLE)::VARCHAR ELSE value END
            AS value,
        place
    FROM (
        SELECT loan_id, delivery_id, valid_from,
            COLUMNS(* EXCLUDE (loan_id, delivery_id, valid_from))::VARCHAR
        FROM versions
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (loan_id, delivery_id, valid_from))))
    JOIN (
        SELECT column_name AS name, column_type, row_number() OVER () AS place FROM (DESCRIBE loans)
    ) USING (name)
), compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first,
        value IS DISTINCT FROM lag(value) OVER in_order AS differs
    FROM cells
    WINDOW in_order AS (
        PARTITION BY loan_id, name ORDER BY valid_from NULLS FIRST, delivery_id NULLS FIRST
    )
), shown AS (
    SELECT loan_id AS loan, delivery_id AS delivery,
        coalesce(list(name ORDER BY place) FILTER (differs AND NOT is_first), []) AS changed_columns
    FROM compared
    GROUP BY ALL
    HAVING bool_or(is_first OR differs)
)
SELECT versions.*, changed_columns,
    row_number() OVER in_order AS version,
    lead(valid_from) OVER in_order AS valid_to,
    lead(loan_id) OVER in_order IS NULL AS is_current
FROM versions JOIN shown ON loan = loan_id AND delivery IS NOT DISTINCT FROM delivery_id
WINDOW in_order AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST, delivery_id NULLS FIRST)
