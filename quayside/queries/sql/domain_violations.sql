SELECT table_name, bad_value, column_name, count(*) AS row_count
FROM (
    SELECT 'csv_users' AS table_name, gender AS bad_value, 'gender' AS column_name
    FROM csv_users WHERE gender NOT IN ('male', 'female', '', 'NaN')
    UNION ALL SELECT 'src_users', gender, 'gender'
    FROM src_users WHERE gender NOT IN ('male', 'female')
    UNION ALL SELECT 'csv_user_actions', action, 'action'
    FROM csv_user_actions WHERE action NOT IN ('create_order', 'cancel_order', '', 'NaN')
    UNION ALL SELECT 'src_user_actions', action, 'action'
    FROM src_user_actions WHERE action NOT IN ('create_order', 'cancel_order')
)
GROUP BY table_name, bad_value, column_name
