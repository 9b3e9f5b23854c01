-- Each element of the valid bodies, with the reason for rejecting it.
WITH listed AS (
    SELECT response_id, job_ts, unnest(elements) AS element,
           generate_subscripts(elements, 1)::INTEGER AS record_no
    FROM {{seller_responses}}
), typed AS (
    SELECT response_id, job_ts, record_no, element ->> '$.status' AS seller_status,
           CASE WHEN json_type(element, '$.seller_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(element ->> '$.seller_id' AS BIGINT) END AS seller_id,
           CASE WHEN json_type(element, '$.risk_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN element ->> '$.risk_score' END AS score
    FROM listed
)
SELECT * EXCLUDE (score),
       try_cast(round(try_cast(score AS DECIMAL(38, 20)), 4) AS DECIMAL(9, 4)) AS risk_score,
       CASE WHEN (seller_id >= 0) IS NOT TRUE THEN 'bad_seller_id'
            WHEN (seller_status IN ('basic', 'premium')) IS NOT TRUE THEN 'bad_status'
            WHEN (score::DOUBLE BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_risk_score' END AS reason
FROM typed
