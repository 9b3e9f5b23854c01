SELECT product_id, name, price, record_start, lag(price) OVER by_start AS previous_price,
       version_no::BIGINT AS version_count
FROM {{scd2_rebuild_history}}
WINDOW by_start AS (PARTITION BY product_id ORDER BY record_start)
QUALIFY lead(version_no) OVER by_start IS NULL
