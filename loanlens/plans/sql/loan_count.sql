SELECT count(*) AS n FROM loans
