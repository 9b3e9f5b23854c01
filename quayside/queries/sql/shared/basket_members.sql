-- Each product of each order, once.
SELECT DISTINCT order_id, product_id
FROM src_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
