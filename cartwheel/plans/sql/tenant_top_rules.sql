SELECT env, timefield, tenant, rank, antecedent, consequent, confidence FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY env, timefield, tenant
                                      ORDER BY confidence DESC NULLS LAST, antecedent ASC, consequent ASC) AS INTEGER) AS rank
    FROM (SELECT *, row_number() OVER (PARTITION BY env, timefield, tenant, antecedent, consequent
                                       ORDER BY time DESC, confidence DESC NULLS LAST) AS copy
          FROM served_rules WHERE tenant IS NOT NULL AND tenant <> 'none')
    WHERE copy = 1)
WHERE rank <= 20
