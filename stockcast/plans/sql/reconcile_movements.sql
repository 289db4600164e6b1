-- Rows and units of all moves, by month and by whether they reach the sales figures.
WITH assessed AS (
    SELECT *,
           CASE WHEN so IS NULL THEN 'no_order' WHEN customer_id IS NULL THEN 'no_customer'
                WHEN product_id IS NULL THEN 'no_product'
                WHEN count(move_date) OVER (PARTITION BY so, product_id, customer_id IS NULL) = 0
                    THEN 'undated_line'
                ELSE 'counted' END AS outcome
    FROM {moves}
)
SELECT outcome, date_trunc('month', move_date)::DATE AS month_start, count(*) AS moves,
       sum(qty) AS units
FROM assessed
GROUP BY ALL
