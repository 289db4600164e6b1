-- Each product's ten closest companions on sales orders.
WITH items AS (
    SELECT so, customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS held
    FROM {order_lines}
    WHERE product_qty > 1e-9
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, a.held AS own, b.held AS other, count(*) AS shared
    FROM items a JOIN items b USING (so, customer_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
    HAVING shared >= 3
)
SELECT product_id, companion_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY shared / (own + other - shared) DESC, companion_id
       )::INT AS companion_rank,
       shared AS shared_baskets, shared / (own + other - shared) AS similarity,
       shared / own AS confidence,
       shared / own / other * (SELECT count(DISTINCT (so, customer_id)) FROM items) AS lift
FROM pairs
QUALIFY companion_rank <= 10
