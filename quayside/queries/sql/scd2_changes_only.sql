WITH runs AS (
    SELECT *, version_no - row_number()
                  OVER (PARTITION BY product_id, name, price ORDER BY version_no) AS run
    FROM {{scd2_rebuild_history}}
)
SELECT product_id, name, price, min(record_start) AS record_start,
       arg_max(record_end, version_no) AS record_end, count(*) AS versions_merged
FROM runs
GROUP BY product_id, name, price, run
