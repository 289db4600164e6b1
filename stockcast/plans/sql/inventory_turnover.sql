-- How often each product's average stock was sold over the period of the stock exports.
WITH period AS (
    SELECT min(exported_at) AS opens, max(exported_at) AS closes, count(DISTINCT exported_at) AS exports
    FROM inventory_history
), sold AS (
    SELECT product_id, sum(product_qty) AS quantity
    FROM {order_lines}
    WHERE move_date >= (SELECT opens FROM period) AND move_date < (SELECT closes FROM period)
    GROUP BY product_id
), held AS (
    SELECT product_id, sum(stock) / (SELECT exports FROM period) AS avg_stock
    FROM {exported_stock}
    GROUP BY product_id
), turned AS (
    SELECT product_id, avg_stock, coalesce(quantity, 0) AS units,
           if(avg_stock > 0.5, units / avg_stock, NULL) AS turns
    FROM held
    LEFT JOIN sold USING (product_id)
)
SELECT *, if(turns > 0, (SELECT epoch(closes - opens) / 86400 FROM period) / turns, NULL)
              AS days_on_hand
FROM turned
