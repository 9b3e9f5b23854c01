SELECT user_id, order_id, user_action, action_time, insertion_ts::DATE AS load_date
FROM {{actions_taken}}
WHERE accepted
