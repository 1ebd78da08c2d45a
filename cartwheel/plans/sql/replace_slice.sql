SELECT antecedent, consequent, confidence, tenant, same_tenant, env, timefield, time
FROM served_rules WHERE NOT (env = 'v1' AND timefield = '180')
UNION ALL
SELECT array_to_string(antecedent, ','), array_to_string(consequent, ','), confidence,
       coalesce(CAST(tenant_id AS VARCHAR), 'none'), CASE WHEN same_tenant THEN 'True' ELSE 'False' END,
       env, CAST(window_days AS VARCHAR), computed_at
FROM tenant_rules WHERE env = 'v1'
