-- The creates and cancels that name an order and a time.
SELECT *, action = 'create_order' AS is_create
FROM src_user_actions
WHERE order_id IS NOT NULL AND action_time IS NOT NULL
  AND action IN ('create_order', 'cancel_order')
