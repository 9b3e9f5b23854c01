SELECT response_id, record_no, job_ts, reason FROM {{seller_records}} WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, job_ts, 'bad_body' FROM {{seller_responses}} WHERE elements IS NULL
