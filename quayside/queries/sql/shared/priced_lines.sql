-- The lines with a product, a time and a positive quantity, valued at the price of that time.
SELECT order_id, product_id, product_quant, creation_time, (price >= 0) IS NOT TRUE AS unpriced,
       CASE WHEN price >= 0 THEN price::BIGINT * product_quant ELSE 0 END AS amount
FROM {{scd2_as_of}}
WHERE product_id IS NOT NULL AND creation_time IS NOT NULL AND product_quant > 0
