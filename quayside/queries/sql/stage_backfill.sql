SELECT run::DATE AS load_date, count(insertion_ts) AS rows_staged,
       count(DISTINCT order_id) AS order_count, coalesce(sum(product_quant), 0)::BIGINT AS units,
       min(creation_time) AS first_time, max(creation_time) AS last_time
FROM generate_series(TIMESTAMP '2022-09-02', TIMESTAMP '2022-10-13', INTERVAL 1 DAY) runs(run)
LEFT JOIN {{lines_taken}} ON insertion_ts = run AND accepted
GROUP BY run
