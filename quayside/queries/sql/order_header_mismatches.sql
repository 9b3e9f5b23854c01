WITH compared AS (
    SELECT coalesce(h.order_id, i.order_id) AS order_id, count(h.order_id) > 0 AS has_header,
           max(h.creation_time) AS header_time, count(i.order_id) AS line_count,
           count(*) FILTER (h.order_id = i.order_id
                            AND h.creation_time IS DISTINCT FROM i.creation_time) AS differing_lines
    FROM src_orders h FULL JOIN src_order_items i ON h.order_id = i.order_id
    GROUP BY 1
)
SELECT order_id,
       CASE WHEN NOT has_header THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN differing_lines > 0 THEN 'time_differs' END AS problem,
       header_time, line_count, differing_lines
FROM compared
WHERE order_id IS NOT NULL AND problem IS NOT NULL
