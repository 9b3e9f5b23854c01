SELECT * EXCLUDE (accepted, written_at), insertion_ts::DATE AS load_date
FROM {{actions_taken}}
WHERE accepted AND insertion_ts = TIMESTAMP '2022-09-24'
