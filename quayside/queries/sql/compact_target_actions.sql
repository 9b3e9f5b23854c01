WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, action_time
        ORDER BY run_no DESC, written_at DESC, action DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1 AS kept
    FROM {{actions_seen}}
)
SELECT action_time::DATE AS action_date, count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (kept AND action = 'cancel_order') AS cancels_after
FROM ranked
GROUP BY action_date
