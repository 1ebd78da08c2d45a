SELECT env, window_days, antecedent, consequent, confidence, rank, tenant_id, same_tenant, computed_at FROM tenant_rules
