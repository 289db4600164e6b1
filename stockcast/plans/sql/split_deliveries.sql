-- The order lines delivered over several weeks.
SELECT so, product_id, count(*) AS moves, count(DISTINCT wh_id) AS warehouses,
       min(week) AS first_week, max(week) AS last_week, sum(qty) AS units,
       sum(qty) FILTER (week < final_week) AS shifted_units
FROM (SELECT *, max(week) OVER (PARTITION BY so, product_id) AS final_week FROM {sales_moves})
GROUP BY so, product_id
HAVING count(DISTINCT week) > 1
