-- The periods in which today's fast movers were out of stock.
WITH checks AS (
    SELECT product_id, unnest((SELECT list(DISTINCT exported_at) FROM inventory_history)) AS exported_at
    FROM {rotation_classes}
    WHERE cls IN ('A', 'B')
), states AS (
    SELECT product_id, exported_at, coalesce(stock, 0) <= 0.5 AS is_out,
           lead(exported_at) OVER in_time AS next_export,
           count(*) FILTER (stock > 0.5) OVER in_time AS run
    FROM checks
    LEFT JOIN {exported_stock} USING (product_id, exported_at)
    WINDOW in_time AS (PARTITION BY product_id ORDER BY exported_at)
), spells AS (
    SELECT product_id, min(exported_at) AS first_export, max(exported_at) AS last_export,
           count(*) AS exports, last(next_export ORDER BY exported_at) AS restocked_at
    FROM states
    WHERE is_out
    GROUP BY product_id, run
)
SELECT s.*, count(so) AS order_count
FROM spells s
LEFT JOIN {order_lines} l
  ON l.product_id = s.product_id AND move_date >= first_export
 AND move_date < coalesce(restocked_at, 'infinity')
GROUP BY ALL
