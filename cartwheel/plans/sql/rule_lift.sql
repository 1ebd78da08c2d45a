SELECT r.env, r.window_days, r.antecedent, r.consequent, r.confidence,
       CAST(u.freq AS DOUBLE) / n.n_baskets AS support,
       r.confidence / (CAST(y.freq AS DOUBLE) / n.n_baskets) AS lift
FROM rules r
JOIN itemsets u ON u.env = r.env AND u.window_days = r.window_days
 AND u.items = list_sort(list_concat(r.antecedent, r.consequent))
JOIN itemsets y ON y.env = r.env AND y.window_days = r.window_days AND y.items = r.consequent
JOIN (SELECT env, window_days, count(*) AS n_baskets FROM baskets GROUP BY 1, 2) n
  ON n.env = r.env AND n.window_days = r.window_days
