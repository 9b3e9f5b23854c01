SELECT user_id, coalesce(u.birth_date, DATE '1970-01-01') AS birth_date,
       coalesce(u.gender, 'male') AS gender, coalesce(u.reg_date, DATE '1970-01-01') AS reg_date,
       update_ts, insertion_ts,
       (u.birth_date IS NULL)::INTEGER + (u.gender IS NULL)::INTEGER
           + (u.reg_date IS NULL)::INTEGER AS defaults_used
FROM {{users_taken}} u
WHERE accepted
