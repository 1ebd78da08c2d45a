SELECT env, window_days, item_id, CAST(count(DISTINCT order_id) AS BIGINT) AS est_baskets
FROM basket_items GROUP BY env, window_days, item_id
