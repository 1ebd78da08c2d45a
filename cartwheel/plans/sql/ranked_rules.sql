SELECT env, window_days, antecedent, consequent, confidence,
       CAST(row_number() OVER (PARTITION BY env, window_days
                               ORDER BY confidence DESC, antecedent ASC, consequent ASC) AS INTEGER) AS rank
FROM rules
