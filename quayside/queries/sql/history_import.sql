SELECT table_name, written AS rows_written, written - (lines - refused) AS rows_filled,
       refused AS rows_rejected
FROM (
    SELECT 'users' AS table_name, (SELECT count(*) FROM {{import_users}}) AS written,
           count(*) AS lines, count(reason) AS refused
    FROM {{archive_user_lines}}
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM {{import_orders}}), count(*), count(reason)
    FROM {{archive_order_lines}}
    UNION ALL
    SELECT 'products', count(*) - count(reason), count(*), count(reason)
    FROM {{archive_product_lines}}
    UNION ALL
    SELECT 'user_actions', count(*) - count(reason), count(*), count(reason)
    FROM {{archive_action_lines}}
    UNION ALL
    SELECT 'order_items', count(*) FILTER (known), count(*), count(*) FILTER (NOT known)
    FROM {{archive_pairs}}
)
