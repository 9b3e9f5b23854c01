WITH good AS (
    SELECT response_id,
           list({'seller_id': seller_id, 'status': seller_status, 'risk_score': risk_score}
                ORDER BY record_no) AS records
    FROM {{seller_records}}
    WHERE reason IS NULL
    GROUP BY response_id
)
SELECT response_id, coalesce(records, []) AS seller_info,
       (len(elements) - len(seller_info))::INTEGER AS records_rejected,
       job_ts AS insertion_ts, job_ts::DATE AS load_date
FROM {{seller_responses}} LEFT JOIN good USING (response_id)
WHERE elements IS NOT NULL
