SELECT env, item_id, tenant_id, item_name, short_name, cdate FROM latest_items
