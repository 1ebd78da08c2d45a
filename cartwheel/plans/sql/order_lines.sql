SELECT env, created_at, tenant_id, order_id, sku_id, listed_name FROM lines
