-- The order lines that the daily runs take, and whether each is accepted.
SELECT order_id, product_id, product_quant::INTEGER AS product_quant,
       date_trunc('second', s.creation_time) AS creation_time,
       (s.creation_time::DATE + 1)::TIMESTAMP AS insertion_ts,
       coalesce(s.product_quant BETWEEN 0 AND 255, true) AS accepted
FROM src_order_items s
WHERE s.creation_time IS NOT NULL
