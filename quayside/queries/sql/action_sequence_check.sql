SELECT order_id, NOT bool_or(is_create) AS missing_create,
       (min(action_time) FILTER (NOT is_create) < min(action_time) FILTER (is_create)) IS TRUE
           AS cancel_first,
       count(DISTINCT action_time) FILTER (is_create) > 1 AS several_creates,
       count(DISTINCT user_id) > 1 AS several_users
FROM {{order_events}}
GROUP BY order_id
HAVING missing_create OR cancel_first OR several_creates OR several_users
