SELECT b.env, b.window_days, CAST(2 AS BIGINT) AS min_count, CAST(coalesce(s.n, 0) AS BIGINT) AS n_itemsets
FROM (SELECT DISTINCT env, window_days FROM baskets) b
LEFT JOIN (SELECT env, window_days, count(*) AS n FROM itemsets GROUP BY 1, 2) s USING (env, window_days)
