-- Final prediction and holdout error of the moving average and the smoothed level.
WITH weeks AS (
    SELECT *, unnest(['MA', 'EWM']) AS model, unnest([average, level]) AS value FROM {smoothed_panel}
), scored AS (
    SELECT product_id, model, max(week_start) AS last_week, arg_max(value, t) AS prediction,
           list_sum(list((units - blind) * (units - blind) ORDER BY t)) / 8 AS error
    FROM weeks
    JOIN (SELECT product_id, model, value AS blind FROM weeks WHERE t = n - 8) USING (product_id, model)
    WHERE t > n - 8
    GROUP BY product_id, model
)
SELECT product_id, model, last_week + 7 * unnest([1, 2, 3, 4]) AS week_start, prediction,
       greatest(round_even(prediction * 10, 0) / 10, 0) + 0 AS forecast,
       if(error < 1e-9, 0, error) AS mse
FROM scored
