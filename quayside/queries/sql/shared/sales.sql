-- The priced lines that belong to an order, and whether that order is cancelled.
SELECT *, EXISTS (
    FROM src_user_actions a WHERE a.order_id = l.order_id AND action = 'cancel_order'
) AS cancelled
FROM {{priced_lines}} l
WHERE order_id IS NOT NULL
