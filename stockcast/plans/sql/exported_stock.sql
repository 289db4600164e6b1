-- Each product's total stock in every export that mentions it.
SELECT product_id, exported_at, sum(if(on_hand::TEXT <> 'nan', on_hand, 0)) AS stock
FROM inventory_history
WHERE product_id IS NOT NULL
GROUP BY product_id, exported_at
