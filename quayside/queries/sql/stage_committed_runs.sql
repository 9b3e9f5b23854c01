SELECT user_id, order_id, action AS user_action, action_time, job_ts AS insertion_ts,
       job_ts::DATE AS load_date, run_no
FROM {{actions_seen}}
WHERE run_no IN (SELECT max(run_no) FROM load_runs WHERE state = 'success' GROUP BY job_ts::DATE)
