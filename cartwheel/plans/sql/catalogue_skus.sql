SELECT env, cdate, sku_id, tenant_id, item_id FROM skus
