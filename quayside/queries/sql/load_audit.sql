WITH timed AS (
    SELECT 'src_users' AS source, update_ts AS moment, written_at FROM src_users
    UNION ALL SELECT 'src_products', update_ts, written_at FROM src_products
    UNION ALL SELECT 'src_user_actions', action_time, written_at FROM src_user_actions
), attempts AS (
    SELECT *, unnest(['src_users', 'src_products', 'src_user_actions']) AS table_name,
           row_number() OVER (PARTITION BY job_ts ORDER BY run_no)::INTEGER AS attempt_no
    FROM load_runs
)
SELECT run_no, table_name, job_ts, state, attempt_no, count(moment) AS rows_read,
       count(moment) FILTER (state = 'success') AS rows_committed,
       min(moment) AS first_time, max(moment) AS last_time
FROM attempts
LEFT JOIN timed ON source = table_name AND moment >= job_ts - INTERVAL 1 DAY AND moment < job_ts
               AND written_at < started_at
GROUP BY run_no, table_name, job_ts, state, attempt_no
