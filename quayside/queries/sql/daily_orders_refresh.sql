WITH events AS {{order_events}}, orders_by_stage AS (
    SELECT stage, (min(action_time) FILTER (is_create))::DATE AS order_date,
           bool_or(NOT is_create) AS cancelled
    FROM (
        SELECT *, 'refreshed' AS stage FROM events
        UNION ALL SELECT *, 'stored' FROM events WHERE written_at < TIMESTAMP '2022-10-01'
    )
    GROUP BY stage, order_id
)
SELECT order_date, count(*) FILTER (stage = 'refreshed') AS order_count,
       count(*) FILTER (stage = 'refreshed' AND cancelled) AS cancelled_orders,
       CASE WHEN count(*) FILTER (stage = 'stored') = 0 THEN 'inserted'
            WHEN count(*) FILTER (stage = 'stored') <> order_count
              OR count(*) FILTER (stage = 'stored' AND cancelled) <> cancelled_orders THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM orders_by_stage
WHERE order_date IS NOT NULL
GROUP BY order_date
HAVING order_count > 0
