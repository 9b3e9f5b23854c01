SELECT DISTINCT user_id, order_id, action, action_time
FROM src_user_actions
WHERE action_time IS NOT NULL
