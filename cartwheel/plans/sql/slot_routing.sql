SELECT env, cycle, cycle_start, CAST(slot AS INTEGER) AS slot,
       CASE WHEN slot = 0 THEN env ELSE env || '_1' END AS table_name
FROM (SELECT env, cycle, TIMESTAMP '2017-01-10 00:00:00' + to_seconds(cycle * 259200) AS cycle_start,
             CASE WHEN env = 'demo' THEN 0 ELSE cycle % 2 END AS slot
      FROM (SELECT e AS env,
                   CAST(floor(epoch(TIMESTAMP '2026-12-02 06:00:00' - TIMESTAMP '2017-01-10 00:00:00') / 259200) AS BIGINT) AS cycle
            FROM (VALUES ('v1'), ('v2'), ('edgj'), ('demo'), ('qa')) t(e)))
