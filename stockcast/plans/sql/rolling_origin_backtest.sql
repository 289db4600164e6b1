-- The two cheap models scored from every past week, by forecast distance.
WITH weeks AS {smoothed_panel}, origins AS (
    SELECT product_id, t, unnest(['MA', 'EWM']) AS model, unnest([average, level]) AS prediction
    FROM weeks
    WHERE t BETWEEN 10 AND n - 4
), errors AS (
    SELECT o.product_id, model, step, count(*)::INT AS origins,
           avg((prediction - units) ** 2) AS squared, avg(abs(prediction - units)) AS absolute
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM origins) o
    JOIN weeks w ON w.product_id = o.product_id AND w.t = o.t + step
    GROUP BY ALL
)
SELECT product_id, model, step, origins, if(squared < 1e-9, 0, squared) AS mse,
       if(absolute < 1e-9, 0, absolute) AS mae
FROM errors
