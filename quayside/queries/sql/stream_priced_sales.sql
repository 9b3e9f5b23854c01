SELECT date_trunc('hour', creation_time) AS hour_start, count(*) AS line_count,
       sum(product_quant)::BIGINT AS units, sum(amount)::BIGINT AS revenue,
       count(*) FILTER (unpriced) AS unpriced_lines
FROM {{priced_lines}}
GROUP BY hour_start
