SELECT env, timefield, tenant_id, rank, item_list, frequency, keywords FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY env, timefield, tenant_id
                                      ORDER BY frequency DESC NULLS LAST, item_list ASC) AS INTEGER) AS rank
    FROM (SELECT g.*, row_number() OVER (PARTITION BY g.env, g.timefield, g.tenant_id, g.item_list
                                         ORDER BY g.time DESC, g.frequency DESC NULLS LAST,
                                                  g.keywords DESC NULLS LAST) AS copy
          FROM served_groups g JOIN slot_pointer p
            ON p.tablename = 'item_group_' || g.env AND g.table_name = p.sign
          WHERE g.tenant_id IS NOT NULL)
    WHERE copy = 1)
WHERE rank <= 20
