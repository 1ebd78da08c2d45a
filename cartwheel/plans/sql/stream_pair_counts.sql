, basket_pairs AS (
    SELECT a.env, a.window_days, a.order_id, [a.item_id, b.item_id] AS items
    FROM basket_items a JOIN basket_items b
      ON a.env = b.env AND a.window_days = b.window_days AND a.order_id = b.order_id
     AND a.item_id < b.item_id)
SELECT env, window_days, items, CAST(count(*) AS BIGINT) AS freq
FROM basket_pairs GROUP BY env, window_days, items
