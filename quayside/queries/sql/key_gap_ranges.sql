WITH ids AS (
    SELECT 'csv_users' AS table_name, user_id AS id FROM csv_users WHERE user_id >= 1
    UNION SELECT 'csv_orders', order_id FROM csv_orders WHERE order_id >= 1
), gaps AS (
    SELECT table_name, lag(id, 1, 0) OVER (PARTITION BY table_name ORDER BY id) + 1 AS gap_start,
           id - 1 AS gap_end
    FROM ids
    QUALIFY gap_start <= gap_end
), named AS (
    SELECT unnest(['csv_users', 'csv_orders']) AS parent, unnest([user_id, order_id]) AS id
    FROM csv_user_actions
)
SELECT table_name, gap_start, gap_end, gap_end - gap_start + 1 AS gap_length,
       count(id) AS action_rows
FROM gaps LEFT JOIN named ON parent = table_name AND id BETWEEN gap_start AND gap_end
GROUP BY table_name, gap_start, gap_end
