, late AS (SELECT env, order_id, items FROM baskets WHERE window_days = 7),
early AS (
    SELECT b.env, b.order_id, unnest(b.items) AS item_id FROM baskets b
    WHERE b.window_days = 180 AND NOT EXISTS (SELECT 1 FROM late l WHERE l.env = b.env AND l.order_id = b.order_id)),
common AS (SELECT e.* FROM early e JOIN (SELECT env, item_id FROM early GROUP BY ALL HAVING count(*) >= 2) USING (env, item_id)),
old_sets AS (
    WITH RECURSIVE chain(env, order_id, items, last_item) AS (
        SELECT env, order_id, [item_id], item_id FROM common
        UNION ALL
        SELECT c.env, c.order_id, list_append(c.items, k.item_id), k.item_id
        FROM chain c JOIN common k ON c.env = k.env AND c.order_id = k.order_id AND k.item_id > c.last_item)
    SELECT env, items, count(*) AS freq FROM chain GROUP BY env, items HAVING count(*) >= 2),
old_rules AS (
    SELECT u.env, u.x, u.y, u.freq / a.freq AS confidence
    FROM (SELECT env, freq, y, list_filter(items, lambda i: i <> y) AS x
          FROM (SELECT env, items, freq, unnest(items) AS y FROM old_sets WHERE len(items) >= 2)) u
    JOIN old_sets a ON a.env = u.env AND a.items = u.x WHERE u.freq / a.freq >= 0.1),
cases AS (
    SELECT env, order_id, z, list_filter(items, lambda i: i <> z) AS rest
    FROM (SELECT env, order_id, items, unnest(items) AS z FROM late WHERE len(items) >= 2)),
suggested AS (
    SELECT c.env, c.order_id, c.z, r.y, max(r.confidence) AS confidence
    FROM cases c JOIN old_rules r ON r.env = c.env AND list_has_all(c.rest, r.x) AND NOT list_contains(c.rest, r.y)
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY env, order_id, z ORDER BY confidence DESC, y) AS place FROM suggested),
answers AS (
    SELECT env, order_id, z, count(*) FILTER (WHERE y = z) AS hit, count(*) FILTER (WHERE y = z AND place <= 5) AS top_hit
    FROM ranked GROUP BY ALL)
SELECT c.env, count(*) AS n_cases, count(a.z) AS n_answered, CAST(coalesce(sum(a.hit), 0) AS BIGINT) AS n_hits,
       CAST(coalesce(sum(a.top_hit), 0) AS BIGINT) AS n_top_hits, coalesce(sum(a.top_hit), 0) / count(*) AS hit_rate
FROM cases c LEFT JOIN answers a ON a.env = c.env AND a.order_id = c.order_id AND a.z = c.z
GROUP BY c.env
