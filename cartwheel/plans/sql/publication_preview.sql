, moves AS (
    SELECT env, sign, CASE WHEN env = 'demo' OR cycle % 2 = 0 THEN env ELSE env || '_1' END AS new_table
    FROM (SELECT DISTINCT substr(tablename, 12) AS env, sign,
                 CAST(floor(epoch(TIMESTAMP '2026-12-02 06:00:00' - TIMESTAMP '2017-01-10 00:00:00') / 259200) AS BIGINT) AS cycle
          FROM slot_pointer WHERE starts_with(tablename, 'item_group_'))),
sides AS (
    SELECT * FROM (
        SELECT g.env, g.timefield, g.table_name = m.sign AS is_old, g.frequency,
               list_sort(list_distinct(string_split(g.item_list, ','))) AS items,
               row_number() OVER (PARTITION BY g.env, g.timefield, g.table_name, list_sort(list_distinct(string_split(g.item_list, ',')))
                                  ORDER BY g.time DESC, g.frequency DESC NULLS LAST) AS copy
        FROM served_groups g JOIN moves m ON g.env = m.env AND g.table_name IN (m.sign, m.new_table)
        WHERE m.sign <> m.new_table)
    WHERE copy = 1)
SELECT coalesce(o.env, n.env) AS env, coalesce(o.timefield, n.timefield) AS timefield, coalesce(o.items, n.items) AS items,
       CASE WHEN o.env IS NULL THEN 'added' WHEN n.env IS NULL THEN 'dropped' ELSE 'recounted' END AS change,
       o.frequency AS old_frequency, n.frequency AS new_frequency
FROM (SELECT * FROM sides WHERE is_old) o FULL JOIN (SELECT * FROM sides WHERE NOT is_old) n
  ON o.env = n.env AND o.timefield = n.timefield AND o.items = n.items
WHERE o.env IS NULL OR n.env IS NULL OR o.frequency IS DISTINCT FROM n.frequency
