SELECT order_id, action_time, count(*) AS row_count,
       count(DISTINCT (user_id, user_action)) AS variants,
       count(DISTINCT user_action) FILTER (accepted) = 2 AS create_and_cancel
FROM {{actions_taken}}
GROUP BY order_id, action_time
HAVING variants > 1
