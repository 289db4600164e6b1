-- Croston's weekly demand rate for the products of class C and D.
WITH numbered AS (
    SELECT product_id, units,
           (week_start - greatest(min(week_start) OVER (), max(week_start) OVER () - 78 * 7)) / 7 + 1
               AS t
    FROM {weekly_sales}
), demands AS (
    SELECT *, t - lag(t, 1, 0) OVER (PARTITION BY product_id ORDER BY t) AS gap
    FROM numbered
    WHERE t >= 1 AND units > 0
), smoothed AS (
    SELECT product_id, count(*) AS weeks,
           list_reduce(list(units ORDER BY t), lambda s, y: s + 0.1 * (y - s)) AS demand_size,
           list_reduce(list(gap ORDER BY t), lambda s, y: s + 0.1 * (y - s)) AS demand_interval
    FROM demands
    GROUP BY product_id
)
SELECT product_id, cls, coalesce(weeks, 0) AS demand_weeks, demand_size, demand_interval,
       coalesce(demand_size / demand_interval, 0) AS weekly_rate
FROM {rotation_classes}
LEFT JOIN smoothed USING (product_id)
WHERE cls IN ('C', 'D')
