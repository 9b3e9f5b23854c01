WITH lives AS (
    SELECT order_id,
           first(user_id ORDER BY action_time, user_id NULLS LAST) FILTER (is_create) AS user_id,
           min(action_time) FILTER (is_create) AS created_at,
           min(action_time) FILTER (NOT is_create) AS cancelled_at
    FROM {{order_events}}
    GROUP BY order_id
)
SELECT *, CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled'
               WHEN created_at IS NOT NULL THEN 'created' ELSE 'unknown' END AS status
FROM src_orders LEFT JOIN lives USING (order_id)
