-- The demand that fast movers missed in the weeks in which they were out of stock.
WITH spells AS (
    SELECT product_id, first_export, coalesce(restocked_at, TIMESTAMP '9999-01-01') AS until
    FROM {stockout_spells}
), weeks AS (
    SELECT product_id, week_start, units,
           sum(greatest(epoch(least(until, (week_start + 7)::TIMESTAMP)
                              - greatest(first_export, week_start::TIMESTAMP)), 0)) / 604800 AS out_share
    FROM {demand_panel}
    JOIN spells USING (product_id)
    GROUP BY ALL
), normal AS (
    SELECT product_id, avg(units) AS normal_units
    FROM weeks
    JOIN (SELECT product_id, min(week_start) AS launch FROM {weekly_sales} GROUP BY ALL) USING (product_id)
    WHERE out_share = 0 AND week_start >= launch
    GROUP BY ALL
), meanwhile AS (
    SELECT product_id, week_start, sum(product_qty) AS sold
    FROM {order_lines}
    JOIN spells USING (product_id)
    WHERE move_date >= first_export AND move_date < until
    GROUP BY ALL
)
SELECT weeks.*, normal_units, coalesce(sold, 0) AS sold_while_out,
       greatest(normal_units * out_share - greatest(sold_while_out, 0), 0) AS lost_units,
       units + lost_units AS adjusted_units
FROM weeks
LEFT JOIN normal USING (product_id)
LEFT JOIN meanwhile USING (product_id, week_start)
WHERE out_share > 0
