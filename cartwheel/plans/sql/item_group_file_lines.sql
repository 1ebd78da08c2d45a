SELECT env, window_days,
       array_to_string(items, ',') || chr(1) || CAST(freq AS VARCHAR) || chr(1) || CAST(tenant_id AS VARCHAR)
       || chr(1) || coalesce(array_to_string(keywords, ','), '') || chr(1) || '2026-12-02 06:00:00' AS line
FROM attributed WHERE tenant_id IS NOT NULL
