WITH target AS {{daily_load_orders}}, parts AS (
    SELECT creation_time, 1 AS header, NOT EXISTS (
        FROM target t
        WHERE t.order_id = o.order_id AND t.creation_time = date_trunc('second', o.creation_time)
    ) AS missing
    FROM src_orders o
    UNION ALL BY NAME
    SELECT creation_time, 1 AS line, product_quant NOT BETWEEN 0 AND 255 AS refused
    FROM src_order_items
    UNION ALL BY NAME
    SELECT creation_time, len(product_ids) AS entries FROM target
)
SELECT creation_time::DATE AS creation_date, count(header) AS headers, count(line) AS source_lines,
       count(*) FILTER (refused) AS rejected_lines, count(entries) AS target_orders,
       coalesce(sum(entries), 0)::BIGINT AS target_lines,
       count(*) FILTER (missing) AS headers_missing
FROM parts
GROUP BY creation_date
