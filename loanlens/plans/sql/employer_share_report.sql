SELECT employer_type, count(*) AS n, count(*) / (SELECT count(*) FROM loans) AS share
FROM loans
GROUP BY employer_type
