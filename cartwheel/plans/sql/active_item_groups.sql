SELECT g.table_name, g.env, g.timefield, g.item_list, g.frequency, g.tenant_id, g.keywords, g.time
FROM served_groups g JOIN slot_pointer p ON p.tablename = 'item_group_' || g.env AND g.table_name = p.sign
