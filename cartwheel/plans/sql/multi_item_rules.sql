, sets AS (SELECT env, items, freq FROM itemsets WHERE window_days = 180),
minimal AS (
    SELECT * FROM sets s WHERE NOT EXISTS (
        SELECT 1 FROM sets p WHERE p.env = s.env AND p.freq = s.freq AND len(p.items) < len(s.items) AND list_has_all(s.items, p.items))),
closed AS (
    SELECT * FROM sets s WHERE NOT EXISTS (
        SELECT 1 FROM sets p WHERE p.env = s.env AND p.freq = s.freq AND len(p.items) > len(s.items) AND list_has_all(p.items, s.items)))
SELECT a.env, a.items AS antecedent, list_filter(c.items, lambda i: NOT list_contains(a.items, i)) AS consequent,
       c.freq, c.freq / a.freq AS confidence
FROM minimal a JOIN closed c ON c.env = a.env AND len(c.items) > len(a.items) AND list_has_all(c.items, a.items)
WHERE c.freq / a.freq >= 0.1
