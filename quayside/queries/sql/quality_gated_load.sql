WITH staged AS (
    SELECT 'users' AS table_name, insertion_ts, accepted, user_id AS id, reg_date::TIMESTAMP AS time
    FROM {{users_taken}}
    UNION ALL SELECT 'products', insertion_ts, accepted, product_id, record_start
    FROM {{products_taken}}
    UNION ALL SELECT 'order_items', insertion_ts, accepted, order_id, creation_time
    FROM {{lines_taken}}
    UNION ALL SELECT 'orders', (creation_time::DATE + 1)::TIMESTAMP, true, NULL, NULL
    FROM src_orders WHERE creation_time IS NOT NULL
    UNION ALL SELECT 'user_actions', insertion_ts,
        (user_id IN (SELECT user_id FROM src_users)
         AND order_id IN (SELECT order_id FROM src_orders)
         AND user_action IN ('create_order', 'cancel_order')) IS TRUE, order_id, action_time
    FROM {{actions_taken}}
), verdicts AS (
    SELECT table_name, insertion_ts, count(*) AS rows_staged,
           count(*) FILTER (NOT accepted) AS rows_bad, 50 * rows_bad > rows_staged AS held
    FROM staged
    GROUP BY table_name, insertion_ts
), winners AS (
    SELECT table_name, max(insertion_ts) AS insertion_ts, 1 AS kept
    FROM staged JOIN verdicts USING (table_name, insertion_ts)
    WHERE accepted AND NOT held AND table_name <> 'orders'
    GROUP BY table_name, id, time
)
SELECT table_name, insertion_ts, rows_staged, rows_bad, held, count(kept) AS target_rows
FROM verdicts LEFT JOIN winners USING (table_name, insertion_ts)
GROUP BY ALL
