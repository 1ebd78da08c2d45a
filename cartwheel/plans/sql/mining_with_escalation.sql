SELECT p.env, p.window_days, 0 AS level, CAST(greatest(p.min_count, 2) AS BIGINT) AS min_count,
       CAST(count(s.freq) AS BIGINT) AS n_itemsets
FROM policy p LEFT JOIN itemsets s
  ON s.env = p.env AND s.window_days = p.window_days AND s.freq >= greatest(p.min_count, 2)
GROUP BY p.env, p.window_days, p.min_count
