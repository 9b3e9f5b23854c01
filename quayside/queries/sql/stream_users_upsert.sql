SELECT * FROM src_users
WHERE update_ts IS NOT NULL AND (gender IS NULL OR gender IN ('male', 'female'))
QUALIFY row_number() OVER (PARTITION BY user_id, reg_date ORDER BY written_at DESC) = 1
