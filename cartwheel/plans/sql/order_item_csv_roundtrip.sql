SELECT env, order_id, item_id, created_at FROM order_items
