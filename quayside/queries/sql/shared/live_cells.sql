-- Every value of the five live tables, with its measure and, if it is text, the text.
SELECT 'src_users' AS table_name,
       unnest(['gender', 'user_id', 'birth_date', 'reg_date', 'update_ts', 'written_at'])
           AS column_name,
       unnest([length(gender), user_id, birth_date - DATE '1970-01-01',
               reg_date - DATE '1970-01-01', epoch_us(update_ts), epoch_us(written_at)]) AS measure,
       unnest([gender]) AS words
FROM src_users
UNION ALL
SELECT 'src_products', unnest(['name', 'product_id', 'price', 'update_ts', 'written_at']),
       unnest([length(name), product_id, price, epoch_us(update_ts), epoch_us(written_at)]),
       unnest([name])
FROM src_products
UNION ALL
SELECT 'src_orders', unnest(['order_id', 'creation_time']),
       unnest([order_id, epoch_us(creation_time)]), NULL
FROM src_orders
UNION ALL
SELECT 'src_order_items', unnest(['order_id', 'product_id', 'product_quant', 'creation_time']),
       unnest([order_id, product_id, product_quant, epoch_us(creation_time)]), NULL
FROM src_order_items
UNION ALL
SELECT 'src_user_actions', unnest(['action', 'user_id', 'order_id', 'action_time', 'written_at']),
       unnest([length(action), user_id, order_id, epoch_us(action_time), epoch_us(written_at)]),
       unnest([action])
FROM src_user_actions
