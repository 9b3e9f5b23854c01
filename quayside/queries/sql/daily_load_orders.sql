SELECT order_id, creation_time,
       list(product_id ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_ids,
       list(product_quant ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST)
           AS product_quant,
       insertion_ts
FROM {{lines_taken}}
WHERE accepted
GROUP BY order_id, creation_time, insertion_ts
