-- An 80% range around next week's smoothed forecast.
WITH misses AS (
    SELECT *, units - lag(level) OVER (PARTITION BY product_id ORDER BY t) AS miss
    FROM {smoothed_panel}
), ranked AS (
    SELECT product_id, max(week_start) + 7 AS week_start, count(*)::INT AS errors,
           arg_max(level, t) AS final, list(miss ORDER BY miss) AS sorted
    FROM misses
    WHERE t > 10
    GROUP BY product_id
), published AS (
    SELECT *,
           list_transform([0, sorted[(errors + 9) // 10], sorted[(9 * errors + 9) // 10]],
                          lambda e: greatest(round_even((final + e) * 10, 0) / 10, 0) + 0) AS figures
    FROM ranked
)
SELECT product_id, week_start, errors, figures[1] AS forecast, figures[2] AS lower_bound,
       figures[3] AS upper_bound
FROM published
