-- Classes per warehouse, beside each product's class over all of them.
WITH sold AS (
    SELECT product_id, wh_id, count(DISTINCT week_start) AS weeks, sum(product_qty) AS units
    FROM {recent_lines}
    WHERE wh_id IS NOT NULL
    GROUP BY product_id, wh_id
)
SELECT product_id, wh_id, coalesce(s.stock, 0) AS stock, coalesce(weeks, 0) AS active_weeks,
       coalesce(units, 0) AS total_units,
       CASE WHEN weeks >= 11 THEN 'A' WHEN weeks >= 5 THEN 'B'
            WHEN weeks >= 2 THEN 'C' ELSE 'D' END AS cls,
       coalesce(overall.cls, 'D') AS overall_cls
FROM sold
FULL JOIN {stock_positions} s USING (product_id, wh_id)
LEFT JOIN {rotation_classes} overall USING (product_id)
WHERE s.stock > 0.5 OR weeks >= 5
