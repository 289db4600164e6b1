-- Stock to move between warehouses, found by pairing spare and missing units one by one.
WITH positions AS (
    SELECT product_id, wh_id, cls, total_units, stock - greatest(reserved, 0) AS free
    FROM {warehouse_rotation}
    LEFT JOIN (
        SELECT product_id, wh_id, sum(reserved_quantity) AS reserved FROM {warehouse_stock} GROUP BY ALL
    ) USING (product_id, wh_id)
    WHERE cls <> 'C'
), amounts AS (
    SELECT product_id, wh_id, cls = 'D' AS is_spare,
           if(is_spare, floor(free), ceil(total_units * 4 / 24 - free))::BIGINT AS amount
    FROM positions
), units AS (
    SELECT product_id, wh_id, is_spare,
           row_number() OVER (PARTITION BY product_id, is_spare ORDER BY amount DESC, wh_id) AS unit
    FROM (SELECT *, unnest(range(amount)) FROM amounts)
)
SELECT product_id, spare.wh_id AS from_wh_id, missing.wh_id AS to_wh_id, count(*) AS units
FROM units spare
JOIN units missing USING (product_id, unit)
WHERE spare.is_spare AND NOT missing.is_spare
GROUP BY ALL
