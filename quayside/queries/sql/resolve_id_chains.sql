SELECT DISTINCT product_id, coalesce(final_id, product_id) AS final_product_id,
       coalesce(hops, 0) AS hops
FROM src_products LEFT JOIN {{final_product_ids}} USING (product_id)
