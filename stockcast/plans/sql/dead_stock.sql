-- Stock that hardly sells, how long it has been idle and where most of it lies.
WITH fullest AS (
    SELECT product_id, wh_id AS top_wh_id, stock AS top_wh_stock
    FROM {stock_positions}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY stock DESC, wh_id) = 1
)
SELECT product_id, stock, reserved_quantity, last_sale_week, idle_weeks, top_wh_id, top_wh_stock
FROM {stock_totals}
LEFT JOIN {rotation_classes} USING (product_id)
LEFT JOIN {product_sales_span} USING (product_id)
LEFT JOIN fullest USING (product_id)
WHERE stock > 0.5 AND coalesce(cls, 'D') = 'D'
