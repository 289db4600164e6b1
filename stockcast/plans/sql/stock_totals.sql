-- Stock and reservations of each product across warehouses.
SELECT product_id,
       coalesce(sum(i.on_hand), 0) AS stock,
       coalesce(sum(i.reserved_quantity), 0) AS reserved_quantity,
       stock - coalesce(sum(i.reserved_quantity), 0) AS available,
       count(DISTINCT wh_id) AS warehouses
FROM {warehouse_stock} i
WHERE product_id IS NOT NULL
GROUP BY product_id
