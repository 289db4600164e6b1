-- The gap-free weekly demand of all fast movers.
WITH weekly AS (
    SELECT * FROM {weekly_sales}
    WHERE product_id IN (SELECT product_id FROM {rotation_classes} WHERE cls IN ('A', 'B'))
), mondays AS (
    SELECT generate_series(greatest(min(week_start), max(week_start) - 78 * 7), max(week_start),
                           INTERVAL 7 DAY)
    FROM weekly
), calendar AS (
    SELECT product_id, unnest((FROM mondays))::DATE AS week_start
    FROM (SELECT DISTINCT product_id FROM weekly)
)
SELECT product_id, week_start, coalesce(units, 0) AS units, coalesce(customers, 0) AS customers
FROM calendar
LEFT JOIN weekly USING (product_id, week_start)
