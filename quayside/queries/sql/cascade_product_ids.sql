SELECT order_id, coalesce(final_id, i.product_id) AS product_id,
       i.product_id AS original_product_id, product_quant, creation_time
FROM src_order_items i LEFT JOIN {{final_product_ids}} f ON f.product_id = i.product_id
