-- Typed views of the raw exports at the default run (as of 2026-12-02 06:00:00):
-- ids must be base-10 integers, times 'yyyy-MM-dd HH:mm:ss[.f]'; the order
-- snapshot is the run date's, the catalogue every export.
WITH
raw_headers AS (
    SELECT env, cdate, line, string_split(line, chr(1)) AS f FROM header_lines),
raw_lines AS (
    SELECT env, cdate, line, string_split(line, chr(1)) AS f FROM detail_lines),
raw_skus AS (
    SELECT env, cdate, line, string_split(line, chr(1)) AS f FROM sku_lines),
raw_items AS (
    SELECT env, cdate, line, string_split(line, chr(1)) AS f FROM item_lines),
typed_headers AS (
    SELECT env, cdate, line, len(f) AS n_fields,
           TRY_CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS BIGINT) AS order_id,
           TRY_CAST(CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,9})?')
                         THEN f[2] END AS TIMESTAMP) AS created_at
    FROM raw_headers),
typed_lines AS (
    SELECT env, cdate, line, len(f) AS n_fields,
           TRY_CAST(CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,9})?')
                         THEN f[1] END AS TIMESTAMP) AS created_at,
           TRY_CAST(CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN f[2] END AS BIGINT) AS tenant_id,
           TRY_CAST(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN f[3] END AS BIGINT) AS order_id,
           f[4] = 'null' AS no_sku,
           TRY_CAST(CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN f[4] END AS BIGINT) AS sku_id,
           f[5] AS listed_name
    FROM raw_lines),
typed_skus AS (
    SELECT env, cdate, line, len(f) AS n_fields,
           TRY_CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS BIGINT) AS sku_id,
           TRY_CAST(CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN f[5] END AS BIGINT) AS tenant_id,
           TRY_CAST(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN f[6] END AS BIGINT) AS item_id
    FROM raw_skus),
typed_items AS (
    SELECT env, cdate, line, len(f) AS n_fields,
           TRY_CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS BIGINT) AS item_id,
           TRY_CAST(CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN f[5] END AS BIGINT) AS tenant_id,
           f[7] AS item_name, f[8] AS short_name
    FROM raw_items),
headers AS (
    SELECT env, order_id, created_at FROM typed_headers
    WHERE cdate = DATE '2026-12-02' AND n_fields = 2 AND order_id IS NOT NULL AND created_at IS NOT NULL),
lines AS (
    SELECT env, created_at, tenant_id, order_id, CASE WHEN no_sku THEN NULL ELSE sku_id END AS sku_id, listed_name
    FROM typed_lines
    WHERE cdate = DATE '2026-12-02' AND n_fields = 5 AND created_at IS NOT NULL AND order_id IS NOT NULL
      AND (no_sku OR sku_id IS NOT NULL)),
skus AS (
    SELECT env, cdate, sku_id, tenant_id, item_id FROM typed_skus
    WHERE n_fields >= 6 AND sku_id IS NOT NULL AND item_id IS NOT NULL),
items AS (
    SELECT env, cdate, item_id, tenant_id, item_name, short_name FROM typed_items
    WHERE n_fields >= 8 AND item_id IS NOT NULL),
joined AS (
    SELECT h.env, h.order_id, h.created_at, l.tenant_id, l.sku_id, l.listed_name
    FROM headers h JOIN lines l ON h.env = l.env AND h.order_id = l.order_id
    WHERE h.created_at > TIMESTAMP '2026-05-26 00:00:00' AND l.created_at > TIMESTAMP '2026-05-26 00:00:00'),
by_sku AS (
    SELECT j.env, j.order_id, s.item_id, j.created_at
    FROM joined j JOIN skus s ON j.env = s.env AND j.sku_id = s.sku_id),
by_name AS (
    SELECT j.env, j.order_id, i.item_id, j.created_at
    FROM joined j JOIN items i ON j.env = i.env AND j.listed_name = i.item_name
    WHERE j.sku_id IS NULL),
order_items AS (
    SELECT * FROM by_sku UNION ALL SELECT * FROM by_name),
windows AS (
    SELECT CAST(d AS INTEGER) AS window_days,
           CAST(DATE '2026-12-02' - CAST(d AS INTEGER) AS TIMESTAMP) AS cutoff
    FROM (VALUES (7), (30), (90), (180)) t(d)),
baskets AS (
    SELECT o.env, w.window_days, o.order_id, list_sort(list_distinct(list(o.item_id))) AS items
    FROM order_items o JOIN windows w ON o.created_at > w.cutoff
    GROUP BY o.env, w.window_days, o.order_id),
basket_items AS (
    SELECT env, window_days, order_id, unnest(items) AS item_id FROM baskets),
frequent_singles AS (
    SELECT env, window_days, item_id FROM basket_items
    GROUP BY env, window_days, item_id HAVING count(*) >= 2),
kept_items AS (
    SELECT b.* FROM basket_items b
    JOIN frequent_singles s USING (env, window_days, item_id)),
subsets AS (
    -- every ascending chain of frequent single items inside one basket
    WITH RECURSIVE chain(env, window_days, order_id, items, last_item) AS (
        SELECT env, window_days, order_id, [item_id], item_id FROM kept_items
        UNION ALL
        SELECT c.env, c.window_days, c.order_id, list_append(c.items, k.item_id), k.item_id
        FROM chain c JOIN kept_items k
          ON c.env = k.env AND c.window_days = k.window_days AND c.order_id = k.order_id
         AND k.item_id > c.last_item)
    SELECT env, window_days, items FROM chain),
itemsets AS (
    SELECT env, window_days, items, CAST(count(*) AS BIGINT) AS freq
    FROM subsets GROUP BY env, window_days, items HAVING count(*) >= 2),
rules AS (
    SELECT u.env, u.window_days, u.antecedent, [u.y] AS consequent,
           CAST(u.freq AS DOUBLE) / a.freq AS confidence
    FROM (SELECT env, window_days, freq, y, list_filter(items, lambda x: x <> y) AS antecedent
          FROM (SELECT env, window_days, items, freq, unnest(items) AS y FROM itemsets
                WHERE window_days = 180 AND len(items) >= 2)) u
    JOIN itemsets a ON u.env = a.env AND u.window_days = a.window_days AND a.items = u.antecedent
    WHERE CAST(u.freq AS DOUBLE) / a.freq >= 0.1),
latest_items AS (
    SELECT env, item_id, tenant_id, item_name, short_name, cdate FROM (
        SELECT *, row_number() OVER (PARTITION BY env, item_id
                                     ORDER BY cdate DESC, item_name DESC, short_name DESC,
                                              tenant_id DESC NULLS LAST) AS rn
        FROM items) WHERE rn = 1),
policy AS (
    SELECT env, window_days, n_baskets, frac + per_n / n_baskets AS min_support,
           CAST(ceil(CAST(frac AS DECIMAL(38, 12)) * n_baskets + CAST(per_n AS DECIMAL(38, 12))) AS BIGINT) AS min_count
    FROM (SELECT b.env, b.window_days, b.n_baskets,
                 CASE b.env
                   WHEN 'edgj' THEN CASE b.window_days WHEN 7 THEN 0.00016 WHEN 30 THEN 0.00015 WHEN 90 THEN 0.000206
                                                        WHEN 180 THEN 0.0001327 ELSE 0.0002 END
                   WHEN 'v1' THEN CASE b.window_days WHEN 7 THEN 0.00002 WHEN 30 THEN 0.000012 WHEN 90 THEN 0.000018
                                                      WHEN 180 THEN 0.00001 ELSE 0.00002 END
                   WHEN 'v2' THEN CASE b.window_days WHEN 7 THEN 0.00005 WHEN 30 THEN 0.000028 WHEN 90 THEN 0.000027
                                                      WHEN 180 THEN 0.00002 ELSE 0 END
                   WHEN 'demo' THEN CASE b.window_days WHEN 7 THEN 0.00002 WHEN 30 THEN 0.00002 ELSE 0 END
                   ELSE 0.0001 END AS frac,
                 CASE WHEN b.env = 'v2' AND b.window_days NOT IN (7, 30, 90, 180) THEN 1600
                      WHEN b.env = 'demo' AND b.window_days = 90 THEN 6
                      WHEN b.env = 'demo' AND b.window_days = 180 THEN 9.5
                      WHEN b.env = 'demo' AND b.window_days NOT IN (7, 30) THEN 1600
                      ELSE 0 END AS per_n
          FROM (SELECT env, window_days, CAST(count(*) AS BIGINT) AS n_baskets FROM baskets GROUP BY 1, 2) b)),
job_itemsets AS (
    SELECT s.env, s.window_days, s.items, s.freq
    FROM itemsets s JOIN policy p USING (env, window_days)
    WHERE s.freq >= greatest(p.min_count, 2)),
job_rules AS (
    SELECT u.env, u.window_days, u.antecedent, [u.y] AS consequent,
           CAST(u.freq AS DOUBLE) / a.freq AS confidence
    FROM (SELECT env, window_days, freq, y, list_filter(items, lambda x: x <> y) AS antecedent
          FROM (SELECT env, window_days, items, freq, unnest(items) AS y FROM job_itemsets
                WHERE window_days = 180 AND len(items) >= 2)) u
    JOIN job_itemsets a ON u.env = a.env AND u.window_days = a.window_days AND a.items = u.antecedent
    WHERE CAST(u.freq AS DOUBLE) / a.freq >= 0.1),
tenant_rules AS (
    SELECT r.env, r.window_days, r.antecedent, r.consequent, r.confidence,
           CAST(row_number() OVER (PARTITION BY r.env, r.window_days
                                   ORDER BY r.confidence DESC, r.antecedent ASC, r.consequent ASC) AS INTEGER) AS rank,
           CASE WHEN o.same THEN o.t_min END AS tenant_id, o.same AS same_tenant,
           TIMESTAMP '2026-12-02 06:00:00' AS computed_at
    FROM job_rules r
    JOIN (SELECT x.env, x.window_days, x.antecedent, x.consequent, min(l.tenant_id) AS t_min,
                 coalesce(count(l.tenant_id) = count(*) AND min(l.tenant_id) = max(l.tenant_id), false) AS same
          FROM (SELECT *, unnest(list_concat(antecedent, consequent)) AS item_id FROM job_rules) x
          LEFT JOIN latest_items l ON l.env = x.env AND l.item_id = x.item_id
          GROUP BY x.env, x.window_days, x.antecedent, x.consequent) o
      ON o.env = r.env AND o.window_days = r.window_days AND o.antecedent = r.antecedent
     AND o.consequent = r.consequent),
display AS (
    SELECT env, item_id, tenant_id,
           CASE WHEN item_name IS NOT NULL AND item_name <> '' THEN item_name
                WHEN short_name IS NOT NULL THEN short_name ELSE '' END AS display_name
    FROM latest_items),
name_runs AS (
    SELECT env, item_id, unnest(r) AS run, generate_subscripts(r, 1) AS run_idx
    FROM (SELECT env, item_id,
                 regexp_extract_all(display_name, '\p{Han}+|(?:[^\P{L}\p{Han}]|\p{Nd})+|(?s:.)') AS r
          FROM display WHERE display_name <> '')),
han_words AS (
    SELECT DISTINCT word FROM lexicon
    WHERE word IS NOT NULL AND regexp_full_match(word, '\p{Han}+') AND length(word) >= 2),
han_starts AS (
    SELECT env, item_id, run_idx, run, unnest(range(1, length(run) + 1)) AS p
    FROM name_runs WHERE regexp_full_match(run, '\p{Han}+')),
han_candidates AS (
    SELECT env, item_id, run_idx, run, p,
           unnest(range(2, least(coalesce((SELECT max(length(word)) FROM han_words), 1),
                                 length(run) - p + 1) + 1)) AS l
    FROM han_starts),
han_best AS (
    SELECT c.env, c.item_id, c.run_idx, c.p, max(c.l) AS l
    FROM han_candidates c JOIN han_words w ON w.word = substr(c.run, c.p, c.l)
    GROUP BY c.env, c.item_id, c.run_idx, c.p),
han_steps AS (
    SELECT h.env, h.item_id, h.run_idx, h.run, h.p, coalesce(b.l, 1) AS l
    FROM han_starts h LEFT JOIN han_best b
      ON b.env = h.env AND b.item_id = h.item_id AND b.run_idx = h.run_idx AND b.p = h.p),
han_walk AS (
    -- left to right: each cut starts where the previous one ended
    WITH RECURSIVE walk(env, item_id, run_idx, run, p, l, sub) AS (
        SELECT env, item_id, run_idx, run, p, l, 0 FROM han_steps WHERE p = 1
        UNION ALL
        SELECT s.env, s.item_id, s.run_idx, s.run, s.p, s.l, w.sub + 1
        FROM walk w JOIN han_steps s
          ON s.env = w.env AND s.item_id = w.item_id AND s.run_idx = w.run_idx AND s.p = w.p + w.l)
    SELECT env, item_id, run_idx, sub, substr(run, p, l) AS token FROM walk),
all_tokens AS (
    SELECT env, item_id, run_idx, 0 AS sub, run AS token FROM name_runs
    WHERE NOT regexp_full_match(run, '\p{Han}+')
    UNION ALL
    SELECT env, item_id, run_idx, sub, token FROM han_walk),
word_tags AS (
    SELECT word, list_sort(list_distinct(list(pos) FILTER (WHERE pos IS NOT NULL))) AS tags
    FROM lexicon WHERE word IS NOT NULL GROUP BY word),
tokens AS (
    SELECT t.env, t.item_id,
           CAST(row_number() OVER (PARTITION BY t.env, t.item_id ORDER BY t.run_idx, t.sub) - 1 AS INTEGER) AS position,
           t.token,
           CASE WHEN len(coalesce(g.tags, CAST([] AS VARCHAR[]))) > 0 THEN g.tags
                WHEN regexp_full_match(t.token, '[\p{P}\p{Z}\s]') THEN ['x'] ELSE ['n'] END AS tags
    FROM all_tokens t LEFT JOIN word_tags g ON g.word = t.token),
kept_tokens AS (
    SELECT env, item_id, list(token ORDER BY position) AS kw FROM tokens
    WHERE NOT list_has_any(tags, ['w', 'x', 'c', 'e', 'r', 'y'])
    GROUP BY env, item_id),
item_keywords AS (
    SELECT l.env, l.item_id, l.tenant_id, coalesce(k.kw, CAST([] AS VARCHAR[])) AS keywords
    FROM latest_items l LEFT JOIN kept_tokens k ON k.env = l.env AND k.item_id = l.item_id),
itemset_members AS (
    SELECT s.env, s.window_days, s.items, s.freq, s.item_id, l.tenant_id,
           CASE WHEN l.tenant_id IS NOT NULL THEN k.keywords END AS keywords
    FROM (SELECT env, window_days, items, freq, unnest(items) AS item_id FROM itemsets) s
    LEFT JOIN latest_items l ON l.env = s.env AND l.item_id = s.item_id
    LEFT JOIN item_keywords k ON k.env = s.env AND k.item_id = s.item_id),
attributed AS (
    SELECT env, window_days, items, freq,
           CASE WHEN min(tenant_id) = max(tenant_id) THEN min(tenant_id) END AS tenant_id,
           CASE WHEN min(tenant_id) = max(tenant_id)
                THEN list_sort(list_filter(list_distinct(flatten(list(keywords) FILTER (WHERE tenant_id IS NOT NULL))),
                                           lambda w: w <> '')) END AS keywords
    FROM itemset_members GROUP BY env, window_days, items, freq),
job_members AS (
    SELECT s.env, s.window_days, s.items, s.freq, l.tenant_id,
           CASE WHEN l.tenant_id IS NOT NULL THEN k.keywords END AS keywords
    FROM (SELECT env, window_days, items, freq, unnest(items) AS item_id FROM job_itemsets) s
    LEFT JOIN latest_items l ON l.env = s.env AND l.item_id = s.item_id
    LEFT JOIN item_keywords k ON k.env = s.env AND k.item_id = s.item_id),
job_groups AS (
    SELECT env, window_days, items, freq, min(tenant_id) AS tenant_id,
           list_sort(list_filter(list_distinct(flatten(list(keywords) FILTER (WHERE tenant_id IS NOT NULL))),
                                 lambda w: w <> '')) AS keywords,
           TIMESTAMP '2026-12-02 06:00:00' AS computed_at
    FROM job_members GROUP BY env, window_days, items, freq
    HAVING min(tenant_id) = max(tenant_id))
