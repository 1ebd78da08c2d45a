SELECT env, window_days, order_id, items FROM baskets
