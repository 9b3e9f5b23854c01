-- The actions that the daily runs take, and whether each is accepted.
SELECT user_id, order_id, action AS user_action, date_trunc('second', s.action_time) AS action_time,
       (s.action_time::DATE + 1)::TIMESTAMP AS insertion_ts, written_at,
       coalesce(action IN ('create_order', 'cancel_order'), true) AS accepted
FROM src_user_actions s
WHERE s.action_time IS NOT NULL
