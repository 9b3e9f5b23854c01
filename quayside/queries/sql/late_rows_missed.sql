WITH due AS (
    SELECT action_time::DATE + 1 AS load_date, written_at, NOT EXISTS (
        FROM load_runs
        WHERE state = 'success' AND started_at > written_at
          AND job_ts > action_time AND job_ts <= action_time + INTERVAL 1 DAY
    ) AS missed
    FROM src_user_actions
    WHERE action_time IS NOT NULL
)
SELECT load_date, count(*) AS rows_due, count(*) FILTER (missed) AS rows_missed,
       max(written_at) FILTER (missed) AS last_written_at,
       CASE WHEN load_date IN (SELECT job_ts::DATE FROM load_runs WHERE state = 'success')
            THEN 'late' ELSE 'not_loaded' END AS cause
FROM due
GROUP BY load_date
HAVING rows_missed > 0
