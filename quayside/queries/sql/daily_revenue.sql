WITH days AS (
    SELECT creation_time::DATE AS sale_date,
           count(DISTINCT order_id) FILTER (NOT cancelled) AS order_count,
           coalesce(sum(product_quant) FILTER (NOT cancelled), 0)::BIGINT AS units,
           coalesce(sum(amount) FILTER (NOT cancelled), 0)::BIGINT AS revenue,
           count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
           coalesce(sum(amount) FILTER (cancelled), 0)::BIGINT AS cancelled_revenue
    FROM {{sales}}
    GROUP BY sale_date
)
SELECT *, sum(revenue) OVER (ORDER BY sale_date)::BIGINT AS running_revenue FROM days
