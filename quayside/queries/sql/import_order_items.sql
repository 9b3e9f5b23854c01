SELECT order_id, product_id, product_quant, creation_time FROM {{archive_pairs}} WHERE known
