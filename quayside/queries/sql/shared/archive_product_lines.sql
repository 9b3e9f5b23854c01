-- Each archived product line, parsed, with the reason for rejecting it.
WITH fields AS (
    SELECT line_no, product_id,
           nullif(nullif(name, ''), 'NaN') AS name,
           nullif(nullif(price, ''), 'NaN') AS price
    FROM csv_products
), judged AS (
    SELECT *, CASE WHEN product_id IS NULL OR product_id < 1 THEN 'bad_id'
                   WHEN NOT regexp_full_match(price, '\d{1,9}') OR length(name) > 50
                   THEN 'unreadable' END AS fault
    FROM fields
)
SELECT line_no, product_id, name, try_cast(price AS INTEGER) AS price,
       coalesce(fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY product_id, fault)
                            THEN 'duplicate_id' END) AS reason
FROM judged
