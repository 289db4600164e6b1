-- The sold or stocked products whose master data spoils the reports.
WITH orders AS (
    SELECT product_id, count(*) AS lines FROM {order_lines} GROUP BY product_id
), raw AS (
    SELECT product_id, count(*) AS listed FROM products GROUP BY product_id
), cleaned AS (
    SELECT product_id, count(*) AS kept,
           bool_or(coalesce(default_code, '') IN ('', 'REVISAR')
                   OR coalesce(description, '') IN ('', 'REVISAR')) AS is_mislabelled
    FROM {cleaned_master}
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN listed IS NULL THEN 'not_in_master' WHEN kept IS NULL THEN 'rejected'
            WHEN kept > 1 THEN 'repeated' WHEN is_mislabelled THEN 'bad_label' END AS reason,
       coalesce(listed, 0) AS master_rows, coalesce(kept, 0) AS cleaned_rows,
       coalesce(cls, 'D') AS cls, coalesce(stock, 0) AS stock, coalesce(lines, 0) AS order_count
FROM orders
FULL JOIN {stock_totals} USING (product_id)
LEFT JOIN {rotation_classes} USING (product_id)
LEFT JOIN raw USING (product_id)
LEFT JOIN cleaned USING (product_id)
WHERE reason IS NOT NULL
