WITH on_time AS (
    SELECT product_id, name, price, date_trunc('second', update_ts) AS record_start,
           (update_ts::DATE + 1)::TIMESTAMP AS insertion_ts
    FROM src_products
    WHERE written_at < update_ts::DATE + 1
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts::DATE ORDER BY written_at DESC) = 1
), old AS (
    SELECT product_id, name, price, record_start,
           lead(record_start, 1, TIMESTAMP '2100-01-01')
               OVER (PARTITION BY product_id ORDER BY record_start) AS record_end,
           insertion_ts
    FROM on_time
    WHERE coalesce(price >= 0, true)
), fresh AS (
    FROM {{daily_load_products}}
)
SELECT fresh.*,
       CASE WHEN old.insertion_ts IS NULL THEN 'inserted'
            WHEN old.name IS DISTINCT FROM fresh.name OR old.price IS DISTINCT FROM fresh.price
                THEN 'replaced'
            WHEN old.record_end <> fresh.record_end THEN 'rechained'
            ELSE 'unchanged' END AS outcome
FROM fresh LEFT JOIN old USING (product_id, record_start)
UNION ALL
SELECT *, 'removed' FROM old ANTI JOIN fresh USING (product_id, record_start)
