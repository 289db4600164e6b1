-- The order lines of the latest week and the 24 before it.
SELECT * FROM {order_lines} QUALIFY week_start >= max(week_start) OVER () - 24 * 7
