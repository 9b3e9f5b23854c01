WITH labelled AS (
    SELECT * REPLACE (
        translate(trim(user_action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS user_action
    )
    FROM {{actions_taken}}
)
SELECT user_id, order_id, user_action, action_time, insertion_ts,
       CASE WHEN accepted THEN 'kept'
            WHEN bool_or(accepted) OVER (PARTITION BY order_id, action_time) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM labelled
WHERE accepted OR user_action IN ('create_order', 'cancel_order')
QUALIFY row_number() OVER (
    PARTITION BY order_id, action_time
    ORDER BY written_at DESC, user_action DESC NULLS LAST, user_id DESC NULLS LAST, accepted DESC
) = 1
