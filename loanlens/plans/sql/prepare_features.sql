SELECT loan_id, coalesce(is_default, -1) AS is_default, features
FROM {{_encoded_records}}
WHERE NOT is_application
