SELECT user_id, birth_date, gender, reg_date, date_trunc('second', update_ts) AS update_ts,
       TIMESTAMP '2022-10-13' AS insertion_ts
FROM {{current_users}}
WHERE gender IS NULL OR gender IN ('male', 'female')
