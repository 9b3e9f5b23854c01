SELECT * EXCLUDE (accepted)
FROM {{users_taken}}
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY user_id, reg_date ORDER BY insertion_ts DESC) = 1
