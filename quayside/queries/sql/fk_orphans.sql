SELECT reference_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'item_order' AS reference_name, order_id AS missing_id
    FROM src_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id FROM src_order_items ANTI JOIN src_products USING (product_id)
    UNION ALL
    SELECT 'action_user', user_id FROM src_user_actions ANTI JOIN src_users USING (user_id)
    UNION ALL
    SELECT 'action_order', order_id FROM src_user_actions ANTI JOIN src_orders USING (order_id)
)
WHERE missing_id IS NOT NULL
GROUP BY reference_name, missing_id
