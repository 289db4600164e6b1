-- A panel of 18 weeks or more, with week t of n and the two cheap models' values after that week.
SELECT product_id, week_start, units,
       row_number() OVER so_far AS t,
       count(*) OVER (PARTITION BY product_id) AS n,
       avg(units) OVER (so_far ROWS 3 PRECEDING) AS average,
       list_reduce(list(units) OVER so_far, lambda s, y: s + 2 / 9 * (y - s)) AS level
FROM {demand_panel}
WINDOW so_far AS (PARTITION BY product_id ORDER BY week_start)
QUALIFY n >= 18
