-- Each archived user line, parsed, with the reason for rejecting it.
WITH fields AS (
    SELECT line_no, user_id,
           nullif(nullif(birth_date, ''), 'NaN') AS born,
           nullif(nullif(gender, ''), 'NaN') AS gender
    FROM csv_users
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(born, '\d\d?/\d\d?/\d\d')
                   THEN try_strptime(born, '%d/%m/%y')::DATE END AS birth_date
    FROM fields
), judged AS (
    SELECT *, CASE WHEN user_id IS NULL OR user_id < 1 THEN 'bad_id'
                   WHEN (born IS NOT NULL AND birth_date IS NULL) OR length(gender) > 6
                   THEN 'unreadable' END AS fault
    FROM parsed
)
SELECT line_no, user_id, birth_date, gender,
       coalesce(fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY user_id, fault)
                            THEN 'duplicate_id' END) AS reason
FROM judged
