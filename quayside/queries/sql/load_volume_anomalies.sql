WITH hours AS (
    SELECT hour_start, count(order_id) AS order_count
    FROM range(TIMESTAMP '2022-09-01', TIMESTAMP '2022-10-13', INTERVAL 1 HOUR) clock(hour_start)
    LEFT JOIN src_orders ON date_trunc('hour', creation_time) = hour_start
    GROUP BY hour_start
)
SELECT *, median(order_count) OVER (
           PARTITION BY hour(hour_start) ORDER BY hour_start
           ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
       ) AS expected,
       CASE WHEN order_count > 2 * expected + 5 THEN 'surge'
            WHEN order_count < expected / 4 - 1 THEN 'drop' ELSE 'normal' END AS verdict
FROM hours
QUALIFY hour_start >= TIMESTAMP '2022-09-15'
