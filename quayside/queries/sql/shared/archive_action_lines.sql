-- Each archived action line, parsed, with the reason for rejecting it.
WITH fields AS (
    SELECT line_no, user_id, order_id,
           nullif(nullif(action, ''), 'NaN') AS action,
           nullif(nullif(action_time, ''), 'NaN') AS acted
    FROM csv_user_actions
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(acted, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
                   THEN try_strptime(acted, '%d/%m/%y %H:%M') END AS action_time
    FROM fields
)
SELECT line_no, p.user_id, p.order_id, action, action_time,
       CASE WHEN (acted IS NOT NULL AND action_time IS NULL) OR length(action) > 20
            THEN 'unreadable'
            WHEN p.user_id IS DISTINCT FROM u.user_id OR p.order_id IS DISTINCT FROM o.order_id
            THEN 'orphan' END AS reason
FROM parsed p
LEFT JOIN {{import_users}} u ON u.user_id = p.user_id
LEFT JOIN {{import_orders}} o ON o.order_id = p.order_id
