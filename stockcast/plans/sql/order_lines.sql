-- One dated line per sales order and product.
SELECT so, product_id,
       first(mov_id ORDER BY src_row) FILTER (mov_id IS NOT NULL) AS mov_id,
       first(wh_id ORDER BY src_row) FILTER (wh_id IS NOT NULL) AS wh_id,
       first(customer_id ORDER BY src_row) AS customer_id,
       sum(qty) AS product_qty,
       max(move_date) AS move_date,
       year(max(move_date))::INT AS calendar_year,
       weekofyear(max(move_date))::INT AS iso_week,
       max(week) AS week_start
FROM {sales_moves}
GROUP BY so, product_id
HAVING max(week) IS NOT NULL
