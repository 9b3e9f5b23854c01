-- Where each renumbered id ends, found by following its changes one at a time.
WITH RECURSIVE moves AS (
    FROM product_id_changes WHERE old_product_id <> new_product_id
), walk AS (
    SELECT old_product_id AS product_id, arg_min(new_product_id, change_no) AS id,
           min(change_no) AS reached, 1 AS hops
    FROM moves
    GROUP BY old_product_id
    UNION ALL
    SELECT product_id, arg_min(new_product_id, change_no), min(change_no), hops + 1
    FROM walk JOIN moves ON old_product_id = id AND change_no > reached
    GROUP BY product_id, hops
)
SELECT product_id, arg_max(id, hops) AS final_id, max(hops) AS hops FROM walk GROUP BY product_id
