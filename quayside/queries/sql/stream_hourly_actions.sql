SELECT date_trunc('hour', action_time) AS hour_start, action AS user_action,
       count(*) FILTER (written_at <= action_time + INTERVAL 24 HOUR) AS on_time_rows,
       count(*) FILTER (written_at > action_time + INTERVAL 24 HOUR) AS late_rows
FROM src_user_actions
WHERE action_time IS NOT NULL AND action IN ('create_order', 'cancel_order')
GROUP BY hour_start, action
