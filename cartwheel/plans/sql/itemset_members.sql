SELECT env, window_days, items, item_id, tenant_id, keywords FROM itemset_members
