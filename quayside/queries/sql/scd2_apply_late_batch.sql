WITH early AS (
    SELECT product_id, name, price, update_ts AS record_start
    FROM src_products
    WHERE update_ts IS NOT NULL AND written_at < TIMESTAMP '2022-10-01'
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY written_at DESC) = 1
), stored AS (
    SELECT *, lead(record_start, 1, TIMESTAMP '2100-01-01')
                  OVER (PARTITION BY product_id ORDER BY record_start) AS record_end
    FROM early
)
SELECT h.* EXCLUDE (version_no),
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN s.name IS DISTINCT FROM h.name OR s.price IS DISTINCT FROM h.price THEN 'replaced'
            WHEN s.record_end <> h.record_end THEN 'closed'
            ELSE 'unchanged' END AS outcome
FROM {{scd2_rebuild_history}} h
LEFT JOIN stored s ON s.product_id = h.product_id AND s.record_start = h.record_start
