WITH ratings AS {{seller_feed_load}}, steps AS (
    SELECT insertion_ts AS job_ts, lag(insertion_ts) OVER (ORDER BY insertion_ts) AS earlier
    FROM ratings
    GROUP BY insertion_ts
    QUALIFY earlier IS NOT NULL
), olds AS (
    SELECT job_ts, seller_id, seller_status AS old_status, risk_score AS old_risk
    FROM ratings JOIN steps ON insertion_ts = earlier
), news AS (
    SELECT job_ts, seller_id, seller_status AS new_status, risk_score AS new_risk
    FROM ratings JOIN steps ON insertion_ts = job_ts
)
SELECT job_ts, seller_id,
       CASE WHEN old_status IS NULL THEN 'appeared'
            WHEN new_status IS NULL THEN 'vanished'
            WHEN old_status <> new_status THEN 'status_changed'
            WHEN abs(new_risk - old_risk) >= 0.2 THEN 'risk_jump' END AS change_type,
       old_status, new_status, old_risk, new_risk
FROM olds FULL JOIN news USING (job_ts, seller_id)
WHERE change_type IS NOT NULL
