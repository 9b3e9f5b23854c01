WITH rejected (table_name, insertion_ts, reason) AS (
    SELECT 'users', insertion_ts, 'unknown_gender' FROM {{users_taken}} WHERE NOT accepted
    UNION ALL
    SELECT 'products', insertion_ts, 'price_too_low' FROM {{products_taken}} WHERE NOT accepted
    UNION ALL
    SELECT 'order_items', insertion_ts,
           if(product_quant < 0, 'product_quant_too_low', 'product_quant_too_high')
    FROM {{lines_taken}} WHERE NOT accepted
    UNION ALL
    SELECT 'user_actions', insertion_ts, 'unknown_user_action'
    FROM {{actions_taken}} WHERE NOT accepted
)
SELECT table_name, insertion_ts::DATE AS load_date, reason, count(*) AS rows_rejected
FROM rejected
GROUP BY ALL
