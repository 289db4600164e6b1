-- First sale, last sale and longest pause of every product.
WITH weeks AS (
    SELECT product_id, week_start, max(week_start) OVER () AS latest,
           (week_start - lag(week_start) OVER (PARTITION BY product_id ORDER BY week_start)) // 7 - 1
               AS gap
    FROM {weekly_sales}
)
SELECT product_id, min(week_start) AS first_sale_week, max(week_start) AS last_sale_week,
       count(*) AS sale_weeks, ((max(latest) - max(week_start)) // 7)::INT AS idle_weeks,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM weeks
GROUP BY product_id
