SELECT order_id, creation_time,
       list(product_id ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS product_ids,
       list(product_quant ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST)
           AS product_quant,
       (creation_time::DATE + 1)::TIMESTAMP AS insertion_ts
FROM {{import_order_items}}
WHERE creation_time IS NOT NULL AND coalesce(product_quant, 0) <= 255
GROUP BY order_id, creation_time
