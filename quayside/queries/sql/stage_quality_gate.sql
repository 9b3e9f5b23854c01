WITH staged AS (
    SELECT action_time::DATE + 1 AS load_date,
           (user_id IN (SELECT user_id FROM src_users)
            AND order_id IN (SELECT order_id FROM src_orders)
            AND action IN ('create_order', 'cancel_order')) IS NOT TRUE AS bad
    FROM src_user_actions
    WHERE action_time IS NOT NULL
)
SELECT load_date, count(*) AS rows_staged, count(*) FILTER (bad) AS rows_bad,
       50 * rows_bad <= rows_staged AS passed,
       CASE WHEN passed THEN rows_staged - rows_bad ELSE 0 END AS rows_released
FROM staged
GROUP BY load_date
