-- Weeks of stock per fast mover, and which run out before a new order could arrive.
WITH figures AS (
    SELECT product_id, cls, total_units, coalesce(stock, 0) AS stock,
           coalesce(available, 0) AS available, lead_days
    FROM {rotation_classes}
    LEFT JOIN {stock_totals} USING (product_id)
    LEFT JOIN (SELECT product_id, max(sale_delay) AS lead_days FROM {cleaned_master} GROUP BY ALL)
        USING (product_id)
    WHERE cls IN ('A', 'B')
)
SELECT *, if(total_units > 0, greatest(available, 0) / (total_units / 24), NULL) AS cover_weeks,
       CASE WHEN stock <= 0.5 THEN 'out' WHEN lead_days IS NULL THEN 'no_lead_time'
            WHEN total_units > 0 AND available * 168 < total_units * lead_days THEN 'short'
            ELSE 'covered' END AS status
FROM figures
