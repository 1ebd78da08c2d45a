SELECT env, window_days, items FROM baskets
