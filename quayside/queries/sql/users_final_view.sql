WITH seen AS (
    SELECT u.*, run_no, job_ts
    FROM load_runs JOIN src_users u ON written_at < started_at
    WHERE state = 'success'
    QUALIFY row_number() OVER (PARTITION BY run_no, user_id ORDER BY written_at DESC) = 1
)
SELECT user_id, birth_date, gender, reg_date, update_ts, job_ts AS insertion_ts, run_no,
       count(*) OVER (PARTITION BY user_id, reg_date) AS stored_rows
FROM seen
WHERE update_ts >= job_ts - INTERVAL 1 DAY AND update_ts < job_ts
QUALIFY row_number() OVER (PARTITION BY user_id, reg_date ORDER BY run_no DESC) = 1
