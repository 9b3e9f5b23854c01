SELECT product_id, name, price, record_start,
       lead(record_start, 1, TIMESTAMP '2100-01-01')
           OVER (PARTITION BY product_id ORDER BY record_start) AS record_end,
       insertion_ts
FROM {{products_taken}}
WHERE accepted
