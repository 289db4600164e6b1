-- The cheap forecast of each week from the 19th, made from the weeks before it.
WITH lagged AS (
    SELECT product_id, week_start, units, t,
           lag(average) OVER so_far AS last_average, lag(level) OVER so_far AS last_level,
           lag(average, 9) OVER so_far AS blind_average, lag(level, 9) OVER so_far AS blind_level,
           list(units) OVER (so_far ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS holdout
    FROM {smoothed_panel}
    WINDOW so_far AS (PARTITION BY product_id ORDER BY t)
), scored AS (
    SELECT *,
           list_sum([(y - blind_average) * (y - blind_average) FOR y IN holdout]) / 8 AS average_mse,
           list_sum([(y - blind_level) * (y - blind_level) FOR y IN holdout]) / 8 AS level_mse,
           if(average_mse < 1e-9 OR average_mse <= level_mse * (1 + 1e-9), last_average, last_level) AS value
    FROM lagged
    WHERE t >= 19
)
SELECT product_id, week_start, units, greatest(round_even(value * 10, 0) / 10, 0) AS forecast
FROM scored
