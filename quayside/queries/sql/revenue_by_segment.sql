WITH buyers AS (
    SELECT order_id, min(user_id) AS user_id
    FROM src_user_actions
    WHERE action = 'create_order'
    GROUP BY order_id
), segmented AS (
    SELECT total, CASE WHEN gender IN ('male', 'female') THEN gender ELSE 'unknown' END AS label,
           CASE WHEN birth_date IS NULL THEN 'unknown'
                WHEN birth_date > DATE '1992-10-13' THEN 'under_30'
                WHEN birth_date <= DATE '1972-10-13' THEN '50_plus' ELSE '30_to_49' END AS band
    FROM {{order_totals}}
    LEFT JOIN buyers USING (order_id)
    LEFT JOIN {{current_users}} USING (user_id)
)
SELECT coalesce(label, 'all') AS gender, coalesce(band, 'all') AS age_band,
       count(*) AS order_count, coalesce(sum(total), 0)::BIGINT AS revenue
FROM segmented
GROUP BY ROLLUP (label, band)
