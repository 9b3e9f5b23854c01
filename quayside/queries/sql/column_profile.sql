WITH listed AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN
        ('src_users', 'src_products', 'src_orders', 'src_order_items', 'src_user_actions')
)
SELECT table_name, column_name, count(cell.column_name) AS row_count,
       count(cell.column_name) - count(measure) AS null_count,
       count(DISTINCT (measure, words)) FILTER (measure IS NOT NULL) AS distinct_count,
       min(measure) AS min_value, max(measure) AS max_value
FROM listed LEFT JOIN {{live_cells}} cell USING (table_name, column_name)
GROUP BY table_name, column_name
