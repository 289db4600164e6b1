-- How far and how steadily each fast mover's past forecasts erred to one side.
WITH errors AS (
    SELECT product_id, week_start, if(abs(forecast - units) < 1e-9, 0, forecast - units) AS miss
    FROM {past_forecasts}
    JOIN (SELECT product_id, min(week_start) AS launch FROM {weekly_sales} GROUP BY ALL) USING (product_id)
    WHERE week_start > launch
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY week_start)
              - row_number() OVER (PARTITION BY product_id, sign(miss) ORDER BY week_start) AS run
    FROM errors
), totals AS (
    SELECT product_id, count(*) AS weeks, if(abs(avg(miss)) < 1e-9, 0, avg(miss)) AS mean_error,
           avg(abs(miss)) AS mae, count(*) FILTER (miss > 0) AS over_weeks,
           count(*) FILTER (miss < 0) AS under_weeks, max(if(miss = 0, 0, run_weeks)) AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, sign(miss), run) AS run_weeks FROM runs)
    GROUP BY product_id
)
SELECT *, weeks * mean_error / nullif(mae, 0) AS tracking_signal,
       CASE WHEN round(tracking_signal, 6) > 4 THEN 'over'
            WHEN round(tracking_signal, 6) < -4 THEN 'under'
            ELSE 'none' END AS bias
FROM totals
