-- Stock per known product and warehouse.
SELECT product_id, wh_id, coalesce(sum(on_hand), 0) AS stock
FROM {warehouse_stock}
WHERE product_id IS NOT NULL AND wh_id IS NOT NULL
GROUP BY product_id, wh_id
