WITH taken AS (
    SELECT *, (update_ts::DATE + 1)::TIMESTAMP AS insertion_ts
    FROM src_users
    WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, update_ts::DATE ORDER BY written_at DESC) = 1
)
SELECT user_id, CASE WHEN insertion_ts < TIMESTAMP '2022-09-23' THEN birth_date END AS birth_date,
       gender, reg_date, date_trunc('second', update_ts) AS update_ts,
       CASE WHEN insertion_ts >= TIMESTAMP '2022-09-23' THEN written_at END AS source_written_at,
       insertion_ts
FROM taken
WHERE gender IS NULL OR gender IN ('male', 'female')
QUALIFY row_number() OVER (PARTITION BY user_id, reg_date ORDER BY insertion_ts DESC) = 1
