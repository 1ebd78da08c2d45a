SELECT env, window_days, n_baskets, frac + per_n / n_baskets AS min_support,
       CAST(ceil(CAST(frac AS DECIMAL(38, 12)) * n_baskets + CAST(per_n AS DECIMAL(38, 12))) AS BIGINT) AS min_count
FROM (SELECT b.env, b.window_days, b.n_baskets,
             CASE b.env
               WHEN 'edgj' THEN CASE b.window_days WHEN 7 THEN 0.00016 WHEN 30 THEN 0.00015 WHEN 90 THEN 0.000206
                                                    WHEN 180 THEN 0.0001327 ELSE 0.0002 END
               WHEN 'v1' THEN CASE b.window_days WHEN 7 THEN 0.00002 WHEN 30 THEN 0.000012 WHEN 90 THEN 0.000018
                                                  WHEN 180 THEN 0.00001 ELSE 0.00002 END
               WHEN 'v2' THEN CASE b.window_days WHEN 7 THEN 0.00005 WHEN 30 THEN 0.000028 WHEN 90 THEN 0.000027
                                                  WHEN 180 THEN 0.00002 ELSE 0 END
               WHEN 'demo' THEN CASE b.window_days WHEN 7 THEN 0.00002 WHEN 30 THEN 0.00002 ELSE 0 END
               ELSE 0.0001 END AS frac,
             CASE WHEN b.env = 'v2' AND b.window_days NOT IN (7, 30, 90, 180) THEN 1600
                  WHEN b.env = 'demo' AND b.window_days = 90 THEN 6
                  WHEN b.env = 'demo' AND b.window_days = 180 THEN 9.5
                  WHEN b.env = 'demo' AND b.window_days NOT IN (7, 30) THEN 1600
                  ELSE 0 END AS per_n
      FROM (SELECT env, window_days, CAST(count(*) AS BIGINT) AS n_baskets FROM baskets GROUP BY 1, 2) b)
