-- The sales that the legacy week key throws into the wrong year.
WITH lines AS (
    SELECT *, date_trunc('week', make_date(calendar_year, 1, 4))::DATE + 7 * (iso_week - 1)
                  AS legacy_week
    FROM {order_lines}
)
SELECT week_start, legacy_week, ((legacy_week - week_start) // 7)::INT AS shift_weeks,
       count(*) AS order_count, count(DISTINCT product_id) AS products, sum(product_qty) AS units
FROM lines
WHERE legacy_week <> week_start
GROUP BY week_start, legacy_week
