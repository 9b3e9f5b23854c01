WITH lines AS (
    SELECT 'csv_users' AS table_name, user_id AS key_value, line_no, [birth_date, gender] AS fields
    FROM csv_users
    UNION ALL SELECT 'csv_products', product_id, line_no, [name, price] FROM csv_products
    UNION ALL SELECT 'csv_orders', order_id, line_no, [creation_time, product_ids, product_quant]
    FROM csv_orders
)
SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS row_count, count(DISTINCT fields) AS variants, min(line_no) AS first_line_no
FROM lines
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
