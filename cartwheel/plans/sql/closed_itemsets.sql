, keyed AS (SELECT env, window_days, items, freq, unnest(items) AS item_id FROM itemsets)
SELECT env, window_days, items, freq FROM itemsets i
WHERE NOT EXISTS (SELECT 1 FROM keyed k
                  WHERE k.env = i.env AND k.window_days = i.window_days AND k.freq = i.freq AND k.item_id = i.items[1]
                    AND len(k.items) > len(i.items) AND list_has_all(k.items, i.items))
