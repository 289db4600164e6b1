-- Safety stock and reorder point of each fast mover, at a service level of 95%.
WITH misses AS (
    SELECT *, units - lag(level) OVER (PARTITION BY product_id ORDER BY t) AS miss
    FROM {smoothed_panel}
), errors AS (
    SELECT product_id, sqrt(avg(miss * miss)) AS weekly_error FROM misses WHERE t > 10 GROUP BY ALL
), demand AS (
    SELECT product_id,
           greatest(list_reduce(list(units ORDER BY week_start), lambda s, y: s + 2 / 9 * (y - s)), 0)
               AS weekly_demand
    FROM {demand_panel}
    GROUP BY product_id
)
SELECT demand.*, weekly_error, lead_days,
       1.6448536269514722 * weekly_error * sqrt(lead_days / 7) AS safety_stock,
       weekly_demand * (lead_days / 7) + safety_stock AS reorder_point,
       coalesce(s.available, 0) AS available,
       CASE WHEN lead_days IS NULL THEN 'no_lead_time'
            WHEN weekly_error IS NULL THEN 'short_history'
            WHEN coalesce(s.available, 0) < reorder_point THEN 'due'
            ELSE 'covered' END AS status
FROM demand
LEFT JOIN errors USING (product_id)
LEFT JOIN (SELECT product_id, max(sale_delay) AS lead_days FROM {cleaned_master} GROUP BY ALL)
    USING (product_id)
LEFT JOIN {stock_totals} s USING (product_id)
