-- Each position's stock by the age of the newest receipts that make it up.
WITH receipts AS (
    SELECT product_id, wh_id, qty,
           (SELECT max(move_date)::DATE FROM movements) - move_date::DATE AS age,
           sum(qty) OVER (PARTITION BY product_id, wh_id ORDER BY move_date DESC, src_row) AS so_far
    FROM {moves}
    WHERE so IS NULL AND qty > 0 AND move_date IS NOT NULL
), layers AS (
    SELECT * FROM {stock_positions} LEFT JOIN receipts USING (product_id, wh_id) WHERE stock > 0.5
), aged AS (
    SELECT product_id, wh_id, age, greatest(least(qty, stock - so_far + qty), 0) AS taken FROM layers
    WHERE age IS NOT NULL
    UNION ALL
    SELECT product_id, wh_id, NULL, max(stock) - coalesce(sum(qty), 0) FROM layers GROUP BY 1, 2
)
SELECT product_id, wh_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' WHEN age > 365 THEN '366+' ELSE 'unknown' END AS age_band,
       sum(taken) AS units, sum(taken * age) / sum(taken) AS mean_age_days
FROM aged
GROUP BY ALL
HAVING units > 1e-9
