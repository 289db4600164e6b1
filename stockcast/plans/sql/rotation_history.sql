-- Each product's periods of unchanged class.
WITH runs AS (
    SELECT *,
           week_start - 7 * (row_number() OVER (PARTITION BY product_id, cls ORDER BY week_start))::INT
               AS run
    FROM {weekly_classes}
)
SELECT product_id, min(week_start) AS from_week, max(week_start) AS to_week,
       count(*)::INT AS weeks, cls
FROM runs
GROUP BY product_id, cls, run
