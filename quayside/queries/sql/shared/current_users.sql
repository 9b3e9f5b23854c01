-- The state of each user that was written last.
SELECT * FROM src_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC) = 1
