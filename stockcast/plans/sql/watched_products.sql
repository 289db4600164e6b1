-- The figures of every stocked or fast-moving product, without labels.
SELECT product_id, coalesce(stock, 0) AS stock, coalesce(reserved_quantity, 0) AS reserved_quantity,
       coalesce(active_weeks, 0) AS active_weeks, total_units, coalesce(avg_weekly, 0) AS avg_weekly,
       coalesce(cls, 'D') AS cls, last_sale_week
FROM {stock_totals} s
FULL JOIN {rotation_classes} r USING (product_id)
LEFT JOIN {product_sales_span} USING (product_id)
WHERE s.stock > 0.5 OR r.cls IN ('A', 'B')
