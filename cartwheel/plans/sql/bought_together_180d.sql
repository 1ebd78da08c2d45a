SELECT env, items, freq FROM itemsets WHERE window_days = 180 AND len(items) >= 2
