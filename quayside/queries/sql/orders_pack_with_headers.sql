WITH packed AS (
    SELECT order_id, count(*) AS lines,
           list(product_id ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST) AS ids,
           list(product_quant::INTEGER ORDER BY product_id NULLS FIRST, product_quant NULLS FIRST)
               AS quantities
    FROM src_order_items
    GROUP BY order_id
)
SELECT order_id, creation_time, coalesce(ids, []) AS product_ids,
       coalesce(quantities, []) AS product_quant, coalesce(lines, 0)::INTEGER AS line_count
FROM src_orders LEFT JOIN packed USING (order_id)
