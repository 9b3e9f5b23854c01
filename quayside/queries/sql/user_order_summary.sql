WITH owned AS (
    SELECT order_id, user_id, action_time, EXISTS (
        FROM src_user_actions c WHERE c.order_id = e.order_id AND c.action = 'cancel_order'
    ) AS cancelled
    FROM {{order_events}} e
    WHERE is_create AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY action_time, user_id) = 1
)
SELECT user_id, count(*) AS order_count, count(*) FILTER (cancelled) AS cancelled_orders,
       min(action_time) AS first_order_at, max(action_time) AS last_order_at,
       coalesce(sum(total) FILTER (NOT cancelled), 0)::BIGINT AS spend
FROM owned LEFT JOIN {{order_totals}} USING (order_id)
GROUP BY user_id
