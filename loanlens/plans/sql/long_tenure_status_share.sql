SELECT censor_status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM {{long_tenure_export}}
GROUP BY censor_status
