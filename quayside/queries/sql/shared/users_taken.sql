-- The state of each user that each daily run takes, and whether it is accepted.
SELECT user_id, birth_date, gender, reg_date, date_trunc('second', s.update_ts) AS update_ts,
       (s.update_ts::DATE + 1)::TIMESTAMP AS insertion_ts,
       coalesce(gender IN ('male', 'female'), true) AS accepted
FROM src_users s
WHERE s.update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, s.update_ts::DATE ORDER BY written_at DESC) = 1
