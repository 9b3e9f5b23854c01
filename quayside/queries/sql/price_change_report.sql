WITH levels AS (
    SELECT product_id, record_start AS changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY record_start) AS old_price,
           price AS new_price
    FROM {{scd2_rebuild_history}}
    WHERE price IS NOT NULL
    QUALIFY old_price IS DISTINCT FROM new_price
)
SELECT *, (new_price::BIGINT - old_price) / nullif(old_price, 0) AS change_ratio,
       epoch_us(changed_at - lag(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at))
           // 1000000 AS held_seconds
FROM levels
QUALIFY old_price IS NOT NULL
