-- The eight features per product and week on which the tree model learns.
WITH pasts AS (
    SELECT *, list_reverse(list(units) OVER (
        PARTITION BY product_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS past
    FROM {demand_panel}
), means AS (
    SELECT *, list_transform([3 / 5, 7 / 9, 15 / 17], lambda r:
        list_sum(list_transform(past, lambda y, age: y * r ** age))
        / list_sum(list_transform(past, lambda y, age: r ** age))) AS ewm
    FROM pasts
    WHERE len(past) >= 8
)
SELECT product_id, week_start, units, ewm[1] AS ewm_4, ewm[2] AS ewm_8, ewm[3] AS ewm_16,
       list_avg(past[1:4]) AS rolling_4, list_avg(past[1:8]) AS rolling_8, customers,
       weekofyear(week_start)::INT AS iso_week, month(week_start)::INT AS month
FROM means
