SELECT * FROM (
    SELECT 'csv_users' AS table_name, line_no, reason FROM {{archive_user_lines}}
    UNION ALL SELECT 'csv_products', line_no, reason FROM {{archive_product_lines}}
    UNION ALL SELECT 'csv_orders', line_no, reason FROM {{archive_order_lines}}
    UNION ALL SELECT 'csv_user_actions', line_no, reason FROM {{archive_action_lines}}
)
WHERE reason IS NOT NULL
