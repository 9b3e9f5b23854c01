WITH sales AS (
    SELECT order_id, creation_time::DATE AS sale_date, product_quant,
           coalesce(price::BIGINT * product_quant, 0) AS amount,
           EXISTS (
               FROM {{daily_load_user_actions}} a
               WHERE a.order_id = l.order_id AND user_action = 'cancel_order'
           ) AS cancelled
    FROM {{lines_taken}} l
    ASOF LEFT JOIN {{daily_load_products}} p
        ON p.product_id = l.product_id AND creation_time >= record_start
    WHERE accepted AND order_id IS NOT NULL AND l.product_id IS NOT NULL AND product_quant > 0
), days AS (
    SELECT sale_date, count(DISTINCT order_id) FILTER (NOT cancelled) AS order_count,
           sum(if(cancelled, 0, product_quant))::BIGINT AS units,
           sum(if(cancelled, 0, amount))::BIGINT AS revenue,
           count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
           sum(if(cancelled, amount, 0))::BIGINT AS cancelled_revenue
    FROM sales
    GROUP BY sale_date
)
SELECT *, sum(revenue) OVER (ORDER BY sale_date)::BIGINT AS running_revenue FROM days
