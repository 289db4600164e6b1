-- The stock positions that need a recount or a correction.
WITH positions AS (
    SELECT product_id, wh_id, count(*) AS row_count, count(on_hand) AS counted,
           count(DISTINCT [on_hand, reserved_quantity]) AS different,
           coalesce(sum(on_hand), 0) AS stock, coalesce(sum(reserved_quantity), 0) AS reserved
    FROM {warehouse_stock}
    GROUP BY product_id, wh_id
)
SELECT product_id, wh_id, row_count, stock AS on_hand, reserved AS reserved_quantity,
       concat_ws(',', if(product_id IS NULL, 'no_product', NULL),
                      if(wh_id IS NULL, 'no_warehouse', NULL),
                      if(counted < row_count, 'no_quantity', NULL),
                      if(different < row_count, 'repeated_row', NULL),
                      if(stock < 0, 'negative_stock', NULL),
                      if(reserved > greatest(stock, 0), 'over_reserved', NULL)) AS problems
FROM positions
WHERE problems <> ''
