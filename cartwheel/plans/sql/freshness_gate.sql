, routing AS (SELECT env, cycle, cycle_start, CAST(slot AS INTEGER) AS slot,
       CASE WHEN slot = 0 THEN env ELSE env || '_1' END AS table_name
FROM (SELECT env, cycle, TIMESTAMP '2017-01-10 00:00:00' + to_seconds(cycle * 259200) AS cycle_start,
             CASE WHEN env = 'demo' THEN 0 ELSE cycle % 2 END AS slot
      FROM (SELECT e AS env,
                   CAST(floor(epoch(TIMESTAMP '2026-12-02 06:00:00' - TIMESTAMP '2017-01-10 00:00:00') / 259200) AS BIGINT) AS cycle
            FROM (VALUES ('v1'), ('v2'), ('edgj'), ('demo'), ('qa')) t(e))))
SELECT r.env, r.table_name,
       CAST(count(*) FILTER (WHERE g.timefield = '7') AS BIGINT) AS n7,
       CAST(count(*) FILTER (WHERE g.timefield = '30') AS BIGINT) AS n30,
       CAST(count(*) FILTER (WHERE g.timefield = '90') AS BIGINT) AS n90,
       CAST(count(*) FILTER (WHERE g.timefield = '180') AS BIGINT) AS n180,
       count(*) FILTER (WHERE g.timefield = '7') > 0 AND count(*) FILTER (WHERE g.timefield = '30') > 0
       AND count(*) FILTER (WHERE g.timefield = '90') > 0 AND count(*) FILTER (WHERE g.timefield = '180') > 0 AS ready
FROM routing r LEFT JOIN served_groups g
  ON g.env = r.env AND g.table_name = r.table_name AND g.time >= r.cycle_start
GROUP BY r.env, r.table_name
