SELECT env, window_days, items, freq FROM itemsets
