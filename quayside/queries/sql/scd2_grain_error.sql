WITH steps (step_hours) AS (
    VALUES (24), (12), (6), (1)
), versions AS (
    SELECT step_hours, product_id, price, date_trunc('second', update_ts) AS record_start
    FROM src_products, steps
    WHERE update_ts IS NOT NULL
    QUALIFY coalesce(price >= 0, true) AND row_number() OVER (
        PARTITION BY step_hours, product_id, update_ts::DATE, hour(update_ts) // step_hours
        ORDER BY written_at DESC
    ) = 1
), errors AS (
    SELECT l.step_hours, amount, abs(coalesce(price::BIGINT * product_quant, 0) - amount) AS error
    FROM (FROM {{priced_lines}}, steps) l
    ASOF LEFT JOIN versions v
        ON v.step_hours = l.step_hours AND v.product_id = l.product_id
       AND creation_time >= record_start
)
SELECT step_hours, count(error) AS line_count, count(*) FILTER (error > 0) AS mispriced_lines,
       coalesce(sum(amount), 0)::BIGINT AS revenue,
       coalesce(sum(error), 0)::BIGINT AS absolute_error
FROM steps LEFT JOIN errors USING (step_hours)
GROUP BY step_hours
