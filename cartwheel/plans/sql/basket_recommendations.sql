SELECT b.env, b.order_id, b.items,
       list_sort(list_distinct(coalesce(
           (SELECT list(r.consequent[1]) FROM rules r
            WHERE r.env = b.env AND len(list_filter(r.antecedent, lambda x: NOT list_contains(b.items, x))) = 0
              AND NOT list_contains(b.items, r.consequent[1])), []))) AS prediction
FROM baskets b WHERE b.window_days = 7
