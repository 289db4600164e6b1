-- The twenty most often ordered products of each warehouse.
WITH counts AS (
    SELECT wh_id, product_id, count(*) AS order_count, sum(product_qty) AS total_units
    FROM {recent_lines}
    WHERE wh_id IS NOT NULL
    GROUP BY wh_id, product_id
)
SELECT wh_id,
       (row_number() OVER (
           PARTITION BY wh_id ORDER BY order_count DESC, total_units DESC, product_id))::INT AS place,
       product_id, order_count, total_units,
       order_count / sum(order_count) OVER (PARTITION BY wh_id) AS order_share
FROM counts
QUALIFY place <= 20
