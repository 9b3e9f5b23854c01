SELECT * EXCLUDE (accepted, written_at)
FROM {{actions_taken}}
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY order_id, action_time
    ORDER BY written_at DESC, user_action DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
