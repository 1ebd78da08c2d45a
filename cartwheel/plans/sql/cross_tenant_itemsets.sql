SELECT env, window_days, items, freq, tenants FROM (
    SELECT s.env, s.window_days, s.items, s.freq,
           list_sort(list_distinct(list(l.tenant_id))) AS tenants
    FROM (SELECT env, window_days, items, freq, unnest(items) AS item_id FROM itemsets) s
    LEFT JOIN latest_items l ON l.env = s.env AND l.item_id = s.item_id
    GROUP BY s.env, s.window_days, s.items, s.freq)
WHERE len(tenants) >= 2
