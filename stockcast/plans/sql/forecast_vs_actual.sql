-- The cheap forecast as of four weeks ago, set against what was then sold.
WITH sold AS {weekly_sales}, known AS (
    SELECT * FROM movements WHERE move_date < (SELECT max(week_start) - 21 FROM sold)
)
SELECT product_id, week_start, model, forecast, coalesce(units, 0) AS actual,
       forecast - actual AS error
FROM (WITH movements AS (FROM known) FROM {forecast_demand_fast})
LEFT JOIN sold USING (product_id, week_start)
