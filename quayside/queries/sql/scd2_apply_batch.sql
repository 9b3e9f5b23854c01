SELECT product_id, name, price, record_start,
       lead(record_start, 1, TIMESTAMP '2100-01-01') OVER by_start AS record_end, insertion_ts,
       CASE TIMESTAMP '2022-10-13' WHEN insertion_ts THEN 'inserted'
                                   WHEN lead(insertion_ts) OVER by_start THEN 'closed'
                                   ELSE 'unchanged' END AS outcome
FROM {{products_taken}}
WHERE accepted AND insertion_ts <= TIMESTAMP '2022-10-13'
WINDOW by_start AS (PARTITION BY product_id ORDER BY record_start)
