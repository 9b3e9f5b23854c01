SELECT seller_id, arg_max(r.seller_status, insertion_ts) AS seller_status,
       arg_max(r.risk_score, insertion_ts) AS risk_score,
       min(insertion_ts) AS first_seen, max(insertion_ts) AS last_seen,
       count(*) AS reading_count, max(r.risk_score) AS max_risk,
       max(insertion_ts) < max(max(insertion_ts)) OVER () AS stale
FROM {{seller_feed_load}} r
GROUP BY seller_id
