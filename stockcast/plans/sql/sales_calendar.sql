-- Company-wide sales for every calendar week, gaps included.
WITH lines AS {order_lines}, calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS monday
    FROM lines
)
SELECT monday AS week_start, weekofyear(monday)::INT AS iso_week, month(monday)::INT AS month,
       count(so) AS order_count, count(DISTINCT so) AS sales_orders,
       count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,
       coalesce(sum(product_qty), 0) AS units
FROM calendar
LEFT JOIN lines ON monday = lines.week_start
GROUP BY monday
