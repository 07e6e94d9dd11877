SELECT
    row_number() OVER (ORDER BY count(*) DESC, industry NULLS LAST) AS rank,
    industry,
    count(*) AS n,
    count(*) / sum(count(*)) OVER () AS share
FROM {{_current_deliveries}}
GROUP BY industry
