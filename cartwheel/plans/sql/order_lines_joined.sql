SELECT env, order_id, created_at, tenant_id, sku_id, listed_name FROM joined
