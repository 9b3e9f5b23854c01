-- Each response with the elements of its body, or with null if the body is no valid JSON array.
SELECT response_id, job_ts, CASE WHEN json_type(document) = 'ARRAY' THEN document::JSON[] END
       AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_sellers)
