SELECT env, order_id, created_at, sku_id, listed_name, 'unknown_sku' AS reason
FROM joined j WHERE sku_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM skus s WHERE s.env = j.env AND s.sku_id = j.sku_id)
UNION ALL
SELECT env, order_id, created_at, sku_id, listed_name, 'unknown_name'
FROM joined j WHERE sku_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM items i WHERE i.env = j.env AND i.item_name = j.listed_name)
