SELECT env, timefield, tenant_id, keyword, items, frequency FROM (
    SELECT *, row_number() OVER (PARTITION BY env, timefield, tenant_id, keyword, items
                                 ORDER BY time DESC, frequency DESC NULLS LAST) AS copy
    FROM (SELECT g.env, g.timefield, g.tenant_id, g.time, g.frequency,
                 unnest(string_split(translate(g.keywords, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')) AS keyword,
                 list_sort(list_distinct(string_split(g.item_list, ','))) AS items
          FROM served_groups g JOIN slot_pointer p
            ON p.tablename = 'item_group_' || g.env AND g.table_name = p.sign)
    WHERE keyword <> '')
WHERE copy = 1
