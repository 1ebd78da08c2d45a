SELECT env, window_days, antecedent, consequent, confidence,
       CASE WHEN same THEN t_min END AS tenant_id, same AS same_tenant
FROM (SELECT r.env, r.window_days, r.antecedent, r.consequent, r.confidence,
             min(l.tenant_id) AS t_min,
             coalesce(count(l.tenant_id) = count(*) AND min(l.tenant_id) = max(l.tenant_id), false) AS same
      FROM (SELECT *, unnest(list_concat(antecedent, consequent)) AS item_id FROM rules) r
      LEFT JOIN latest_items l ON l.env = r.env AND l.item_id = r.item_id
      GROUP BY r.env, r.window_days, r.antecedent, r.consequent, r.confidence)
