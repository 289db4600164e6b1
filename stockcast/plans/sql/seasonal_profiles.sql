-- The 13-week seasonal pattern of every fast mover.
WITH deviations AS (
    SELECT product_id, ((row_number() OVER in_time - 1) % 13 + 1)::INT AS season_week,
           units - avg(units) OVER around AS deviation
    FROM {demand_panel}
    WINDOW in_time AS (PARTITION BY product_id ORDER BY week_start),
           around AS (PARTITION BY product_id ORDER BY week_start
                      ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
    QUALIFY count(*) OVER around = 13 AND count(*) OVER (PARTITION BY product_id) >= 26
), means AS (
    SELECT product_id, season_week, count(*)::INT AS observations,
           avg(deviation) - avg(avg(deviation)) OVER (PARTITION BY product_id) AS centred
    FROM deviations
    GROUP BY product_id, season_week
)
SELECT product_id, season_week, observations, if(abs(centred) < 1e-6, 0, centred) AS effect
FROM means
