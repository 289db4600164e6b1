-- The selling weeks far from a fast mover's median, with the order line most to blame.
WITH weeks AS (
    SELECT product_id, week_start, units, median(units) OVER (PARTITION BY product_id) AS median_units
    FROM {weekly_sales}
    SEMI JOIN {demand_panel} USING (product_id, week_start)
), spreads AS (
    SELECT product_id, 1.4826 * median(abs(units - median_units)) AS robust,
           if(robust < 1e-9, 1.2533 * avg(abs(units - median_units)), robust) AS spread
    FROM weeks
    GROUP BY product_id
)
SELECT weeks.*, spread,
       median_units + sign(units - median_units) * 3.5 * spread AS capped_units,
       so, customer_id, product_qty
FROM weeks
JOIN spreads USING (product_id)
JOIN {order_lines} USING (product_id, week_start)
WHERE abs(units - median_units) > greatest(1e-9, 3.5 * spread)
QUALIFY row_number() OVER (
    PARTITION BY product_id, week_start ORDER BY sign(median_units - units) * product_qty, so
) = 1
