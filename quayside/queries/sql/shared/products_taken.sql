-- The state of each product that each daily run takes, and whether it is accepted.
SELECT product_id, name, price, date_trunc('second', update_ts) AS record_start,
       (update_ts::DATE + 1)::TIMESTAMP AS insertion_ts, coalesce(price >= 0, true) AS accepted
FROM src_products
WHERE update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, update_ts::DATE ORDER BY written_at DESC) = 1
