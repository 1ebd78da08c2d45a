SELECT env, window_days, items, freq, tenant_id, keywords FROM attributed
