SELECT loan_id, features, n_unseen FROM {{_encoded_records}} WHERE is_application
