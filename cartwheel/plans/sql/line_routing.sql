SELECT env, CASE WHEN sku_id IS NOT NULL THEN 'sku' ELSE 'name' END AS route,
       CAST(count(*) AS BIGINT) AS line_count
FROM lines WHERE created_at > TIMESTAMP '2026-05-26 00:00:00' GROUP BY 1, 2
