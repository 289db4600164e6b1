-- Units, customers and order lines per product and week.
SELECT product_id, week_start, sum(product_qty) AS units,
       count(DISTINCT customer_id) AS customers, count(*) AS order_count
FROM {order_lines}
GROUP BY product_id, week_start
