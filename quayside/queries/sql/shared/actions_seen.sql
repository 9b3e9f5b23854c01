-- Each action once per successful attempt that saw it.
SELECT a.*, run_no, job_ts
FROM src_user_actions a
JOIN load_runs ON action_time >= job_ts - INTERVAL 1 DAY AND action_time < job_ts
              AND written_at < started_at
WHERE state = 'success'
