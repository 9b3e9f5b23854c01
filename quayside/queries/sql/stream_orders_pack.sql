SELECT order_id, creation_time,
       list(product_id ORDER BY product_id NULLS FIRST, i.product_quant NULLS FIRST) AS product_ids,
       list(i.product_quant::INTEGER ORDER BY product_id NULLS FIRST, i.product_quant NULLS FIRST)
           AS product_quant
FROM src_order_items i
WHERE order_id IS NOT NULL AND creation_time IS NOT NULL
  AND coalesce(i.product_quant, 0) BETWEEN 0 AND 255
GROUP BY order_id, creation_time
