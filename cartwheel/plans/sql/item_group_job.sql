SELECT env, window_days, items, freq, tenant_id, keywords,
       TIMESTAMP '2026-12-02 06:00:00' AS computed_at
FROM attributed WHERE tenant_id IS NOT NULL
