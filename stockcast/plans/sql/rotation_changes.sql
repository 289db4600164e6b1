-- The products that entered or left the rotation report, or changed class, since last week.
WITH earlier_moves AS (
    SELECT * FROM movements WHERE move_date < (SELECT max(week_start) FROM {order_lines})
), earlier_stock AS (
    SELECT * FROM inventory_history QUALIFY exported_at = max(exported_at) OVER ()
), earlier AS (
    WITH movements AS (FROM earlier_moves), inventory AS (FROM earlier_stock)
    FROM {watched_products}
)
SELECT product_id,
       CASE WHEN earlier.cls IS NULL THEN 'added' WHEN today.cls IS NULL THEN 'removed'
            ELSE 'reclassed' END AS change_type,
       earlier.cls AS old_cls, today.cls AS new_cls,
       earlier.stock AS old_stock, today.stock AS new_stock
FROM earlier
FULL JOIN {watched_products} today USING (product_id)
WHERE earlier.cls IS DISTINCT FROM today.cls
