SELECT 'header' AS source, env, cdate, line,
       CASE WHEN n_fields <> 2 THEN 'field_count' WHEN order_id IS NULL THEN 'bad_id' ELSE 'bad_time' END AS reason
FROM typed_headers WHERE NOT (n_fields = 2 AND order_id IS NOT NULL AND created_at IS NOT NULL)
UNION ALL
SELECT 'line', env, cdate, line,
       CASE WHEN n_fields <> 5 THEN 'field_count'
            WHEN order_id IS NULL OR NOT (no_sku OR sku_id IS NOT NULL) THEN 'bad_id' ELSE 'bad_time' END
FROM typed_lines
WHERE NOT (n_fields = 5 AND order_id IS NOT NULL AND (no_sku OR sku_id IS NOT NULL) AND created_at IS NOT NULL)
UNION ALL
SELECT 'sku', env, cdate, line, CASE WHEN n_fields < 6 THEN 'field_count' ELSE 'bad_id' END
FROM typed_skus WHERE NOT (n_fields >= 6 AND sku_id IS NOT NULL AND item_id IS NOT NULL)
UNION ALL
SELECT 'item', env, cdate, line, CASE WHEN n_fields < 8 THEN 'field_count' ELSE 'bad_id' END
FROM typed_items WHERE NOT (n_fields >= 8 AND item_id IS NOT NULL)
