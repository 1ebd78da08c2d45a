, held AS (SELECT env, order_id, unnest(items) AS item_id FROM baskets WHERE window_days = 180),
counts AS (SELECT env, item_id, count(*) AS n FROM held GROUP BY env, item_id),
pairs AS (
    SELECT a.env, a.item_id, b.item_id AS related_item_id, count(*) AS together
    FROM held a JOIN held b ON a.env = b.env AND a.order_id = b.order_id AND a.item_id <> b.item_id
    GROUP BY a.env, a.item_id, b.item_id)
SELECT env, item_id, related_item_id, tenant_id, together, similarity, rank FROM (
    SELECT p.env, p.item_id, p.related_item_id, x.tenant_id, p.together, p.together / sqrt(a.n * b.n) AS similarity,
           CAST(row_number() OVER (PARTITION BY p.env, p.item_id
                                   ORDER BY CAST(p.together * p.together AS DOUBLE) / (a.n * b.n) DESC, p.related_item_id) AS INTEGER) AS rank
    FROM pairs p
    JOIN latest_items x ON x.env = p.env AND x.item_id = p.item_id
    JOIN latest_items y ON y.env = p.env AND y.item_id = p.related_item_id AND y.tenant_id = x.tenant_id
    JOIN counts a ON a.env = p.env AND a.item_id = p.item_id
    JOIN counts b ON b.env = p.env AND b.item_id = p.related_item_id)
WHERE rank <= 10
