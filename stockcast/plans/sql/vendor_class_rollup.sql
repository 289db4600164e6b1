-- Stock, sales, dead products and stock-outs by vendor and class, with subtotals.
WITH figures AS (
    SELECT vendor_id, coalesce(cls, 'D') AS cls, coalesce(stock, 0) AS held,
           coalesce(total_units, 0) AS sold
    FROM {rotation_classes}
    FULL JOIN {stock_totals} USING (product_id)
    LEFT JOIN (SELECT product_id, min(vendor_id) AS vendor_id FROM {cleaned_master} GROUP BY ALL)
        USING (product_id)
)
SELECT ['vendor_class', 'vendor', 'class', 'total'][grouping(vendor_id, cls) + 1] AS grain,
       vendor_id, cls, count(*) AS products, sum(held) AS stock, sum(sold) AS total_units,
       count(*) FILTER (cls = 'D' AND held > 0.5) AS dead_products,
       count(*) FILTER (cls IN ('A', 'B') AND held <= 0.5) AS stockouts
FROM figures
GROUP BY CUBE (vendor_id, cls)
HAVING count(*) > 0
