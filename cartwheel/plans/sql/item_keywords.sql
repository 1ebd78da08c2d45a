SELECT env, item_id, tenant_id, keywords FROM item_keywords
