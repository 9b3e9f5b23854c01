WITH RECURSIVE members AS {{basket_members}}, totals AS (
    SELECT count(DISTINCT order_id) AS baskets FROM members
), held AS (
    SELECT order_id, [product_id] AS product_ids
    FROM members
    QUALIFY 200 * count(*) OVER (PARTITION BY product_id) >= greatest(1000, (FROM totals))
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM held JOIN members USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY product_ids, product_id)
        >= greatest(1000, (FROM totals))
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (FROM totals) AS support
FROM held
GROUP BY product_ids
