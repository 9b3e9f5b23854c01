WITH versions AS (
    SELECT product_id, name, price, update_ts AS record_start
    FROM src_products
    WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY written_at DESC) = 1
)
SELECT *, lead(record_start, 1, TIMESTAMP '2100-01-01') OVER by_start AS record_end,
       row_number() OVER by_start::INTEGER AS version_no
FROM versions
WINDOW by_start AS (PARTITION BY product_id ORDER BY record_start)
