WITH users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) AS new_id FROM src_users GROUP BY user_id
), orders AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) AS new_id FROM src_orders
), children AS (
    SELECT 'src_user_actions' AS table_name, user_id, order_id, action_time AS row_time
    FROM src_user_actions
    UNION ALL SELECT 'src_order_items', NULL, order_id, creation_time FROM src_order_items
)
SELECT table_name, users.new_id AS user_id, orders.new_id AS order_id,
       c.user_id AS original_user_id, c.order_id AS original_order_id, row_time
FROM children c
LEFT JOIN users ON users.user_id = c.user_id
LEFT JOIN orders ON orders.order_id = c.order_id
WHERE (c.user_id IS NULL) = (users.new_id IS NULL) AND (c.order_id IS NULL) = (orders.new_id IS NULL)
