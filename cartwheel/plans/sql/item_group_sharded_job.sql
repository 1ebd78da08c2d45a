, shard_claims AS (
    SELECT env, window_days, items, freq, shard, min(tenant_id) AS tenant_id,
           list_sort(list_filter(list_distinct(flatten(list(keywords))), lambda w: w <> '')) AS keywords
    FROM (SELECT *, ((tenant_id % 3) + 3) % 3 AS shard FROM itemset_members WHERE tenant_id IS NOT NULL)
    GROUP BY env, window_days, items, freq, shard
    HAVING min(tenant_id) = max(tenant_id))
SELECT env, window_days, items, freq, arg_min(tenant_id, shard) AS tenant_id,
       arg_min(keywords, shard) AS keywords, TIMESTAMP '2026-12-02 06:00:00' AS computed_at
FROM shard_claims GROUP BY env, window_days, items, freq
