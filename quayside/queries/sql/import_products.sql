SELECT product_id, name, price, TIMESTAMP '2022-08-24' AS update_ts
FROM {{archive_product_lines}}
WHERE reason IS NULL
