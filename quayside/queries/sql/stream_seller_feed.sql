SELECT seller_id, seller_status, risk_score, job_ts AS insertion_ts,
       count(*) OVER (PARTITION BY seller_id) AS record_count
FROM {{seller_records}}
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY job_ts DESC, response_id DESC, record_no DESC
) = 1
