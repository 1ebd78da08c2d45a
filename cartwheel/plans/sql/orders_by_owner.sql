, exports AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY env, item_id, cdate
                                                ORDER BY item_name DESC, short_name DESC, tenant_id DESC NULLS LAST) AS rn FROM items)
    WHERE rn = 1),
owned AS (
    SELECT o.env, o.item_id, o.order_id, o.created_at, e.tenant_id, e.item_name,
           row_number() OVER (PARTITION BY o.env, o.item_id, o.order_id, o.created_at
                              ORDER BY e.cdate <= CAST(o.created_at AS DATE) DESC,
                                       CASE WHEN e.cdate <= CAST(o.created_at AS DATE) THEN e.cdate END DESC, e.cdate) AS rn
    FROM order_items o LEFT JOIN exports e ON e.env = o.env AND e.item_id = o.item_id)
SELECT env, item_id, tenant_id, item_name, count(DISTINCT order_id) AS n_orders, min(created_at) AS first_at, max(created_at) AS last_at
FROM owned WHERE rn = 1 GROUP BY env, item_id, tenant_id, item_name
