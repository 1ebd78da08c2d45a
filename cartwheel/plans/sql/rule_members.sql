SELECT r.env, r.window_days, r.antecedent, r.consequent, r.side, r.item_id, l.tenant_id
FROM (SELECT env, window_days, antecedent, consequent, 'antecedent' AS side, unnest(antecedent) AS item_id FROM rules
      UNION ALL
      SELECT env, window_days, antecedent, consequent, 'consequent', unnest(consequent) FROM rules) r
LEFT JOIN latest_items l ON l.env = r.env AND l.item_id = r.item_id
