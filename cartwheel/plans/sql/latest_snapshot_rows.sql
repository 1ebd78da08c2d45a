SELECT env, source, cdate, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT env, 'header' AS source, cdate, max(cdate) OVER (PARTITION BY env) AS newest FROM header_lines
    UNION ALL
    SELECT env, 'line', cdate, max(cdate) OVER (PARTITION BY env) FROM detail_lines)
WHERE cdate = newest GROUP BY env, source, cdate
