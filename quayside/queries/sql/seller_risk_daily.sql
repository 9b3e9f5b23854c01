SELECT insertion_ts AS job_ts, seller_status, count(*) AS seller_count,
       avg(risk_score) AS mean_risk, quantile_disc(risk_score, 0.5) AS median_risk,
       max(risk_score) AS max_risk, count(*) FILTER (risk_score >= 0.8) AS high_risk_sellers
FROM {{seller_feed_load}}
GROUP BY insertion_ts, seller_status
