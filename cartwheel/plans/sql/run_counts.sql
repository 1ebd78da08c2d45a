SELECT b.env, b.window_days, w.cutoff, b.n_baskets, CAST(coalesce(s.n, 0) AS BIGINT) AS n_itemsets
FROM (SELECT env, window_days, CAST(count(*) AS BIGINT) AS n_baskets FROM baskets GROUP BY 1, 2) b
JOIN windows w USING (window_days)
LEFT JOIN (SELECT env, window_days, count(*) AS n FROM itemsets GROUP BY 1, 2) s USING (env, window_days)
