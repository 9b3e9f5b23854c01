WITH weekly AS (
    SELECT date_trunc('week', creation_time)::DATE AS week_start, product_id,
           sum(product_quant)::BIGINT AS units, sum(amount)::BIGINT AS revenue
    FROM {{sales}}
    WHERE NOT cancelled
    GROUP BY week_start, product_id
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, product_id)::INTEGER
           AS place,
       product_id, units, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY week_start), 0) AS revenue_share
FROM weekly
QUALIFY place <= 10
