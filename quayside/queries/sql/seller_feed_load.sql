SELECT seller_id, seller_status, risk_score, job_ts AS insertion_ts
FROM {{seller_records}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY seller_id, job_ts ORDER BY response_id DESC, record_no DESC) = 1
