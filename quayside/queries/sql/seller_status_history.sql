WITH periods AS (
    SELECT *, lead(insertion_ts, 1, TIMESTAMP '2100-01-01') OVER by_run AS next_reading,
           row_number() OVER by_run
               - row_number() OVER (PARTITION BY seller_id, seller_status ORDER BY insertion_ts)
               AS period
    FROM {{seller_feed_load}}
    WINDOW by_run AS (PARTITION BY seller_id ORDER BY insertion_ts)
)
SELECT seller_id, seller_status, min(insertion_ts) AS record_start,
       arg_max(next_reading, insertion_ts) AS record_end,
       count(*) AS reading_count, max(risk_score) AS max_risk
FROM periods
GROUP BY seller_id, seller_status, period
