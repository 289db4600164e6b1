-- Class A to D for every recently sold product.
SELECT product_id,
       count(DISTINCT week_start) AS active_weeks,
       sum(product_qty) AS total_units,
       round_even(total_units / 24 * 10, 0) / 10 + 0 AS avg_weekly,
       CASE WHEN active_weeks >= 11 THEN 'A' WHEN active_weeks >= 5 THEN 'B'
            WHEN active_weeks >= 2 THEN 'C' ELSE 'D' END AS cls
FROM {recent_lines}
GROUP BY product_id
