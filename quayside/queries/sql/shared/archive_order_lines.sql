-- Each archived order line, parsed, with the reason for rejecting it.
WITH fields AS (
    SELECT line_no, order_id,
           nullif(nullif(creation_time, ''), 'NaN') AS created,
           replace(nullif(nullif(product_ids, ''), 'NaN'), '"', '') AS ids,
           replace(nullif(nullif(product_quant, ''), 'NaN'), '"', '') AS quantities
    FROM csv_orders
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(created, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
                   THEN try_strptime(created, '%d/%m/%y %H:%M') END AS creation_time
    FROM fields
), judged AS (
    SELECT *, CASE WHEN order_id IS NULL OR order_id < 1 THEN 'bad_id'
                   WHEN (created IS NOT NULL AND creation_time IS NULL)
                     OR NOT regexp_full_match(ids, '\[ *(\d{1,9} *(, *\d{1,9} *)*)?\]')
                     OR NOT regexp_full_match(quantities, '\[ *(\d{1,9} *(, *\d{1,9} *)*)?\]')
                   THEN 'unreadable' END AS fault
    FROM parsed
)
SELECT line_no, order_id, creation_time,
       try_cast(regexp_extract_all(ids, '\d+') AS BIGINT[]) AS product_ids,
       try_cast(regexp_extract_all(quantities, '\d+') AS INTEGER[]) AS product_quant,
       coalesce(fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY order_id, fault)
                            THEN 'duplicate_id' END) AS reason
FROM judged
