WITH kept AS (
    SELECT order_id, creation_time, product_ids, product_quant
    FROM {{archive_order_lines}}
    WHERE reason IS NULL
), every_id AS (
    SELECT unnest(range(1, CASE WHEN max(order_id) <= 1000 * count(*) THEN max(order_id) END))
           AS order_id
    FROM kept
)
SELECT * FROM kept FULL JOIN every_id USING (order_id)
