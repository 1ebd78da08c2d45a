, envs AS (SELECT DISTINCT substr(tablename, 12) AS env FROM slot_pointer WHERE starts_with(tablename, 'item_group_')),
readers AS (
    SELECT g.env, g.timefield, g.item_list, g.frequency, g.tenant_id, g.keywords, g.time
    FROM served_groups g JOIN slot_pointer p ON p.tablename = 'item_group_' || g.env AND g.table_name = p.sign),
ready AS (SELECT env FROM envs JOIN job_groups USING (env) GROUP BY env HAVING count(DISTINCT window_days) = 4),
cycles AS (
    SELECT env, CASE WHEN env = 'demo' OR floor(epoch(TIMESTAMP '2026-12-02 06:00:00' - TIMESTAMP '2017-01-10 00:00:00') / 259200) % 2 = 0
                     THEN env ELSE env || '_1' END AS table_name
    FROM ready)
SELECT state, r.* FROM readers r, (VALUES ('before'), ('loaded'), ('former')) s(state)
UNION ALL
SELECT 'released', r.* FROM readers r WHERE env NOT IN (SELECT env FROM ready)
UNION ALL
SELECT 'released', g.env, g.timefield, g.item_list, g.frequency, g.tenant_id, g.keywords, g.time
FROM served_groups g JOIN cycles c ON g.env = c.env AND g.table_name = c.table_name
WHERE g.timefield NOT IN ('7', '30', '90', '180')
UNION ALL
SELECT 'released', g.env, CAST(window_days AS VARCHAR), array_to_string(items, ','), freq, tenant_id,
       coalesce(array_to_string(keywords, ','), ''), computed_at
FROM job_groups g JOIN ready USING (env)
