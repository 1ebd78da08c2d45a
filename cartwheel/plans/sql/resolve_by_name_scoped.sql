SELECT j.env, j.order_id, i.item_id, j.created_at
FROM joined j JOIN items i
  ON j.env = i.env AND j.listed_name = i.item_name AND j.tenant_id = i.tenant_id
WHERE j.sku_id IS NULL
