-- Each fast mover's demand as training and holdout vectors.
SELECT product_id, min(week_start) AS first_week, max(week_start) - 7 * 7 AS holdout_week,
       max(week_start) AS last_week,
       list(units ORDER BY t) FILTER (t <= n - 8) AS train,
       list(units ORDER BY t) FILTER (t > n - 8) AS holdout,
       arg_max(average, t) AS tail_mean
FROM {smoothed_panel}
GROUP BY product_id
