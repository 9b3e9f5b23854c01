SELECT user_id, birth_date, gender, reg_date, update_ts, insertion_ts,
       CASE WHEN insertion_ts < TIMESTAMP '2022-10-13' THEN 'kept'
            WHEN lead(insertion_ts) OVER newest_first IS NULL THEN 'inserted'
            WHEN birth_date IS DISTINCT FROM lead(birth_date) OVER newest_first
              OR gender IS DISTINCT FROM lead(gender) OVER newest_first THEN 'updated'
            ELSE 'touched' END AS outcome
FROM {{users_taken}}
WHERE accepted AND insertion_ts <= TIMESTAMP '2022-10-13'
WINDOW newest_first AS (PARTITION BY user_id, reg_date ORDER BY insertion_ts DESC)
QUALIFY row_number() OVER newest_first = 1
