WITH limits(table_name, column_name, high) AS (VALUES
    ('src_users', 'user_id', 4294967295), ('src_users', 'gender', 6),
    ('src_products', 'product_id', 65535), ('src_products', 'price', 4294967295),
    ('src_products', 'name', 50),
    ('src_order_items', 'order_id', 4294967295), ('src_order_items', 'product_id', 65535),
    ('src_order_items', 'product_quant', 255),
    ('src_user_actions', 'user_id', 4294967295), ('src_user_actions', 'order_id', 4294967295),
    ('src_user_actions', 'action', 20)
)
SELECT table_name, column_name, count(measure) AS rows_checked,
       count(*) FILTER (measure < 0) AS too_low, count(*) FILTER (measure > high) AS too_high,
       min(measure) AS min_value, max(measure) AS max_value
FROM limits LEFT JOIN {{live_cells}} USING (table_name, column_name)
GROUP BY table_name, column_name
