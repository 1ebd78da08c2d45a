SELECT env, window_days, CAST(count(*) AS BIGINT) AS n_itemsets,
       1 - round(1000000.0 / count(*), 4) AS keep_quantile, false AS triggered, 0.0 AS threshold
FROM itemsets GROUP BY env, window_days
