SELECT target, env, CAST(count(*) AS BIGINT) AS row_count,
       CAST(ceil(count(*) / 1000.0) AS BIGINT) AS batches
FROM (SELECT 'item_group' AS target, g.env FROM served_groups g
      WHERE NOT EXISTS (SELECT 1 FROM slot_pointer p
                        WHERE p.tablename = 'item_group_' || g.env AND p.sign = g.table_name)
      UNION ALL
      SELECT 'tenant_rule', env FROM served_rules WHERE timefield = '180')
GROUP BY target, env
