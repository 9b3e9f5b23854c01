SELECT user_id, order_id, action AS user_action, action_time, run_no
FROM {{actions_seen}}
QUALIFY row_number() OVER (
    PARTITION BY order_id, action_time
    ORDER BY run_no DESC, written_at DESC, action DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
