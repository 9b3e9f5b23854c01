WITH cohorts AS (
    SELECT user_id, date_trunc('week', reg_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM {{current_users}}
)
SELECT cohort_week, ((action_time::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN src_user_actions USING (user_id)
WHERE action = 'create_order' AND action_time >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
