WITH sides AS (
    SELECT *, written_at >= TIMESTAMP '2022-10-01' AS in_batch
    FROM src_users
    WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, reg_date, in_batch ORDER BY written_at DESC) = 1
)
SELECT user_id, birth_date, gender, reg_date, update_ts,
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN lag(user_id) OVER by_key IS NULL THEN 'inserted'
            WHEN lag(birth_date) OVER by_key IS DISTINCT FROM birth_date
              OR lag(gender) OVER by_key IS DISTINCT FROM gender THEN 'updated'
            ELSE 'touched' END AS outcome
FROM sides
WINDOW by_key AS (PARTITION BY user_id, reg_date ORDER BY in_batch)
QUALIFY lead(user_id) OVER by_key IS NULL
