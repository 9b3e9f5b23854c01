WITH loaded_users AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS stored_rows
    FROM {{daily_load_users}}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY insertion_ts DESC) = 1
), loaded_products AS (
    FROM {{daily_load_products}}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY insertion_ts DESC) = 1
), present_products AS (
    FROM src_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY written_at DESC) = 1
), compared AS (
    SELECT 'users' AS table_name, user_id AS key_value, l.insertion_ts, stored_rows, [
        CASE WHEN s.birth_date IS DISTINCT FROM l.birth_date THEN 'birth_date' END,
        CASE WHEN s.gender IS DISTINCT FROM l.gender THEN 'gender' END,
        CASE WHEN s.reg_date IS DISTINCT FROM l.reg_date THEN 'reg_date' END
    ] AS differences
    FROM {{current_users}} s LEFT JOIN loaded_users l USING (user_id)
    UNION ALL
    SELECT 'products', product_id, l.insertion_ts, 1, [
        CASE WHEN s.name IS DISTINCT FROM l.name THEN 'name' END,
        CASE WHEN s.price IS DISTINCT FROM l.price THEN 'price' END
    ]
    FROM present_products s LEFT JOIN loaded_products l USING (product_id)
)
SELECT table_name, key_value, 'stale' AS problem,
       list_filter(differences, lambda name: name IS NOT NULL) AS differing_columns
FROM compared WHERE insertion_ts IS NOT NULL AND list_count(differences) > 0
UNION ALL SELECT table_name, key_value, 'missing', [] FROM compared WHERE insertion_ts IS NULL
UNION ALL SELECT table_name, key_value, 'doubled', [] FROM compared WHERE stored_rows > 1
