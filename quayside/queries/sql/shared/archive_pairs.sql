-- The paired list entries of the kept archived orders, and whether each one's product is known.
SELECT *, product_id IS NULL OR product_id IN (SELECT product_id FROM {{import_products}}) AS known
FROM (
    SELECT order_id, unnest(product_ids) AS product_id, unnest(product_quant) AS product_quant,
           creation_time
    FROM {{archive_order_lines}}
    WHERE reason IS NULL
)
