SELECT i.*, name, price, record_start
FROM src_order_items i
ASOF LEFT JOIN {{scd2_rebuild_history}} h
    ON i.product_id = h.product_id AND creation_time >= record_start
