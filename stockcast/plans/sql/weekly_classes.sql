-- Each product's class on every Monday from its first sale to the latest week.
WITH weekly AS {weekly_sales}, calendar AS (
    SELECT product_id,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM weekly),
                                  INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly
    GROUP BY product_id
), counted AS (
    SELECT product_id, week_start,
           count(units) OVER (PARTITION BY product_id ORDER BY week_start ROWS 24 PRECEDING) AS weeks
    FROM calendar
    LEFT JOIN weekly USING (product_id, week_start)
)
SELECT product_id, week_start,
       CASE WHEN weeks >= 11 THEN 'A' WHEN weeks >= 5 THEN 'B'
            WHEN weeks >= 2 THEN 'C' ELSE 'D' END AS cls
FROM counted
