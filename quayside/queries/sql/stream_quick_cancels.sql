WITH events AS {{order_events}}
SELECT DISTINCT a.order_id, a.action_time AS created_at, b.action_time AS cancelled_at,
       epoch_us(b.action_time - a.action_time) // 1000000 AS wait_seconds
FROM events a JOIN events b ON a.order_id = b.order_id
WHERE a.is_create AND NOT b.is_create
  AND b.action_time BETWEEN a.action_time AND a.action_time + INTERVAL 30 MINUTE
