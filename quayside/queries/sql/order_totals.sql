SELECT order_id, min(creation_time) AS first_time, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, sum(product_quant)::BIGINT AS units,
       sum(amount)::BIGINT AS total, count(*) FILTER (unpriced) AS unpriced_lines
FROM {{priced_lines}}
WHERE order_id IS NOT NULL
GROUP BY order_id
