SELECT table_name, env, timefield, item_list, frequency, tenant_id, keywords, time,
       CAST(count(*) AS BIGINT) AS copies
FROM served_groups GROUP BY ALL HAVING count(*) > 1
