SELECT product_id, name, price, record_start, record_end
FROM {{scd2_rebuild_history}}
WHERE record_start <= TIMESTAMP '2022-10-01' AND TIMESTAMP '2022-10-01' < record_end
