SELECT env, window_days, antecedent, consequent, confidence FROM rules
