WITH kept AS (
    SELECT user_id, birth_date, gender,
           DATE '2022-08-24' AS reg_date, TIMESTAMP '2022-08-24' AS update_ts
    FROM {{archive_user_lines}}
    WHERE reason IS NULL
), every_id AS (
    SELECT unnest(range(1, CASE WHEN max(user_id) <= 1000 * count(*) THEN max(user_id) END))
           AS user_id
    FROM kept
)
SELECT * FROM kept FULL JOIN every_id USING (user_id)
