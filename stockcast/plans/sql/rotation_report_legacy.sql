-- The rotation report with the mixed-year week key, and active weeks in place of the average.
WITH lines AS (
    SELECT product_id, product_qty,
           date_trunc('week', make_date(calendar_year, 1, 4))::DATE + 7 * (iso_week - 1) AS week
    FROM {order_lines}
), sold AS (
    SELECT product_id, count(DISTINCT week) FILTER (is_recent) AS weeks,
           sum(product_qty) FILTER (is_recent) AS total_units, max(week) AS last_sale_week
    FROM (SELECT *, week >= max(week) OVER () - 24 * 7 AS is_recent FROM lines)
    GROUP BY product_id
)
SELECT product_id, coalesce(stock, 0) AS stock, coalesce(reserved_quantity, 0) AS reserved_quantity,
       coalesce(weeks, 0) AS active_weeks, total_units, coalesce(weeks, 0)::DOUBLE AS avg_weekly,
       CASE WHEN weeks >= 11 THEN 'A' WHEN weeks >= 5 THEN 'B'
            WHEN weeks >= 2 THEN 'C' ELSE 'D' END AS cls,
       last_sale_week, coalesce(default_code, 'REVISAR') AS code,
       coalesce(description, 'REVISAR') AS description
FROM {stock_totals} s
FULL JOIN sold USING (product_id)
LEFT JOIN {cleaned_master} USING (product_id)
WHERE s.stock > 0.5 OR weeks >= 5
