-- Each product's forecast split over the warehouses that ship it, beside their stock.
WITH shares AS (
    SELECT product_id, wh_id,
           sum(product_qty) / sum(sum(product_qty)) OVER (PARTITION BY product_id) AS share
    FROM {recent_lines}
    WHERE wh_id IS NOT NULL AND product_qty > 0
    GROUP BY product_id, wh_id
)
SELECT product_id, wh_id, share, share * demand AS forecast_units, coalesce(stock, 0) AS stock
FROM shares
JOIN (SELECT product_id, sum(forecast) AS demand FROM {forecast_demand_fast} GROUP BY ALL)
    USING (product_id)
LEFT JOIN {stock_positions} USING (product_id, wh_id)
