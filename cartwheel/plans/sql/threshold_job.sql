SELECT env, window_days, CAST(n AS BIGINT) AS n_itemsets, 1 - round(1000000.0 / n, 4) AS keep_quantile,
       CAST(NULL AS DOUBLE) AS threshold
FROM (SELECT env, window_days, count(*) AS n FROM job_itemsets GROUP BY 1, 2)
WHERE n > CASE WHEN window_days = 180 THEN 1500000 ELSE 1200000 END
