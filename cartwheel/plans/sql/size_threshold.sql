, run_sizes AS (
    SELECT env, window_days, CAST(count(*) AS BIGINT) AS n_itemsets,
           1 - round(1000000.0 / count(*), 4) AS keep_quantile,
           CASE WHEN window_days = 180 THEN 1500000 ELSE 1200000 END AS trig
    FROM itemsets GROUP BY env, window_days),
positions AS (
    SELECT env, window_days, n_itemsets, keep_quantile, trig,
           greatest(0.0, least(keep_quantile * (n_itemsets - 1), n_itemsets - 1.0)) AS q
    FROM run_sizes),
ranked_freq AS (
    SELECT env, window_days, freq,
           row_number() OVER (PARTITION BY env, window_days ORDER BY freq) - 1 AS r
    FROM itemsets)
SELECT p.env, p.window_days, p.n_itemsets, p.keep_quantile, p.n_itemsets > p.trig AS triggered,
       CASE WHEN p.n_itemsets > p.trig
            THEN lo.freq + (p.q - floor(p.q)) * (hi.freq - lo.freq) + 1 ELSE 0.0 END AS threshold
FROM positions p
JOIN ranked_freq lo ON lo.env = p.env AND lo.window_days = p.window_days AND lo.r = floor(p.q)
JOIN ranked_freq hi ON hi.env = p.env AND hi.window_days = p.window_days AND hi.r = ceil(p.q)
