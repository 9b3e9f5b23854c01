WITH staged AS (
    SELECT creation_time::DATE + 1 AS load_date, count(*) AS rows_before
    FROM src_order_items
    WHERE creation_time IS NOT NULL
    GROUP BY load_date
), outcomes AS (
    SELECT job_ts::DATE AS load_date, arg_max(state, run_no) AS last_state
    FROM load_runs
    GROUP BY load_date
)
SELECT load_date, rows_before,
       load_date < DATE '2022-10-07' AND coalesce(last_state = 'success', false) AS dropped,
       CASE WHEN dropped THEN 0 ELSE rows_before END AS rows_after
FROM staged LEFT JOIN outcomes USING (load_date)
