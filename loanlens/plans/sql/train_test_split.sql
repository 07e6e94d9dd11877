SELECT
    loan_id,
    is_default,
    (('0x' || md5('42:' || loan_id)[1:8])::BIGINT % 100)::INT AS bucket,
    CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM loans
