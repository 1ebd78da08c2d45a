, late AS (SELECT env, order_id, items FROM baskets WHERE window_days = 7),
early AS (
    SELECT b.env, b.order_id, b.items FROM baskets b
    WHERE b.window_days = 180 AND NOT EXISTS (SELECT 1 FROM late l WHERE l.env = b.env AND l.order_id = b.order_id)),
counted AS (
    SELECT s.env, s.items, s.freq AS recent_freq,
           (SELECT count(*) FROM early e WHERE e.env = s.env AND list_has_all(e.items, s.items)) AS earlier_freq,
           (SELECT count(*) FROM late l WHERE l.env = s.env) AS n_recent,
           (SELECT count(*) FROM early e WHERE e.env = s.env) AS n_earlier
    FROM itemsets s WHERE s.window_days = 7 AND len(s.items) >= 2),
shares AS (
    SELECT *, recent_freq / n_recent AS recent_share, CASE WHEN n_earlier = 0 THEN 0.0 ELSE earlier_freq / n_earlier END AS earlier_share FROM counted)
SELECT env, items, recent_freq, earlier_freq, recent_share, earlier_share,
       CASE WHEN earlier_freq > 0 THEN recent_share / earlier_share END AS growth
FROM shares WHERE recent_share > earlier_share
