WITH history AS {{scd2_rebuild_history}}, days AS (
    SELECT product_id,
           unnest(generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2022-10-12', INTERVAL 1 DAY))
               AS midnight
    FROM history
    GROUP BY product_id
)
SELECT d.product_id, midnight::DATE AS price_date, price, record_start, (
    SELECT count(*) FROM history c
    WHERE c.product_id = d.product_id AND c.record_start::DATE = midnight::DATE
) AS changes_in_day
FROM days d ASOF JOIN history h ON d.product_id = h.product_id AND midnight >= record_start
