SELECT row_number() OVER (ORDER BY count(*) DESC, industry NULLS LAST) AS rank, industry, count(*) AS n
FROM loans
GROUP BY industry
