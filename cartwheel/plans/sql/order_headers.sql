SELECT env, order_id, created_at FROM headers
