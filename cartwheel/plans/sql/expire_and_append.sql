SELECT table_name, env, timefield, item_list, frequency, tenant_id, keywords, time
FROM served_groups
WHERE NOT (table_name = 'v1' AND timefield = '7' AND time < TIMESTAMP '2026-12-01 00:00:00')
UNION ALL
SELECT 'v1', env, CAST(window_days AS VARCHAR), array_to_string(items, ','), freq, tenant_id,
       coalesce(array_to_string(keywords, ','), ''), TIMESTAMP '2026-12-02 06:00:00'
FROM attributed WHERE tenant_id IS NOT NULL AND env = 'v1' AND window_days = 7
