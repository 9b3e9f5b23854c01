WITH taken AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, update_ts) + INTERVAL 6 HOUR AS insertion_ts,
           date_trunc('second', update_ts) AS record_start
    FROM src_products
    WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, insertion_ts ORDER BY written_at DESC) = 1
)
SELECT product_id, name, price, record_start,
       lead(record_start, 1, TIMESTAMP '2100-01-01')
           OVER (PARTITION BY product_id ORDER BY record_start) AS record_end,
       insertion_ts
FROM taken
WHERE coalesce(price >= 0, true)
