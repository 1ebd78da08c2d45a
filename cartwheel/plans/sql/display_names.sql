SELECT env, item_id, tenant_id,
       CASE WHEN item_name IS NOT NULL AND item_name <> '' THEN item_name
            WHEN short_name IS NOT NULL THEN short_name ELSE '' END AS display_name
FROM latest_items
