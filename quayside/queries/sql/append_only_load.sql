WITH due AS (
    FROM (
        SELECT 'users' AS table_name, insertion_ts, user_id AS id, reg_date::TIMESTAMP AS time
        FROM {{users_taken}} WHERE accepted
        UNION ALL SELECT 'products', insertion_ts, product_id, record_start
        FROM {{products_taken}} WHERE accepted
        UNION ALL SELECT 'user_actions', insertion_ts, order_id, action_time
        FROM {{actions_taken}} WHERE accepted
        UNION ALL SELECT 'orders', insertion_ts, order_id, creation_time FROM {{daily_load_orders}}
    )
    WHERE insertion_ts <= TIMESTAMP '2022-10-13'
), judged AS (
    SELECT *, table_name = 'products' AS is_version,
           insertion_ts = TIMESTAMP '2022-10-13' AS is_repeated,
           row_number() OVER (PARTITION BY table_name, id, time ORDER BY insertion_ts DESC) = 1
               AS is_visible,
           insertion_ts = max(insertion_ts) OVER (PARTITION BY table_name, id) AS is_last
    FROM due
)
-- A version gets a closed copy when another follows it, and when its own run is repeated.
SELECT table_name, insertion_ts,
       count(*) + count(*) FILTER (is_repeated)
           + count(*) FILTER (is_version AND (is_repeated OR NOT is_last)) AS rows_stored,
       count(*) FILTER (is_visible) AS rows_visible,
       count(*) FILTER (is_version AND is_last) AS open_versions
FROM judged
GROUP BY table_name, insertion_ts
