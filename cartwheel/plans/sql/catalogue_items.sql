SELECT env, cdate, item_id, tenant_id, item_name, short_name FROM items
