SELECT env, window_days, items, freq FROM job_itemsets
WHERE (env, window_days) IN (SELECT env, window_days FROM job_itemsets GROUP BY 1, 2
                             HAVING count(*) > CASE WHEN window_days = 180 THEN 1500000 ELSE 1200000 END)
