WITH taken AS (
    SELECT 'users' AS table_name, insertion_ts, accepted FROM {{users_taken}}
    UNION ALL SELECT 'products', insertion_ts, accepted FROM {{products_taken}}
    UNION ALL SELECT 'order_items', insertion_ts, accepted FROM {{lines_taken}}
    UNION ALL SELECT 'user_actions', insertion_ts, accepted FROM {{actions_taken}}
    UNION ALL SELECT 'orders', (creation_time::DATE + 1)::TIMESTAMP, true
    FROM src_orders WHERE creation_time IS NOT NULL
), kept AS (
    SELECT 'users' AS table_name, insertion_ts FROM {{daily_load_users}}
    UNION ALL SELECT 'products', insertion_ts FROM {{daily_load_products}}
    UNION ALL SELECT 'order_items', insertion_ts FROM {{daily_load_orders}}
    UNION ALL SELECT 'user_actions', insertion_ts FROM {{daily_load_user_actions}}
)
SELECT table_name, insertion_ts, count(*) FILTER (accepted) AS rows_staged,
       count(*) FILTER (NOT accepted) AS rows_rejected,
       count(*) FILTER (accepted IS NULL) AS target_rows
FROM (FROM taken UNION ALL BY NAME FROM kept)
GROUP BY table_name, insertion_ts
