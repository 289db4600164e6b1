-- All recently sold, properly labelled products, the most often ordered first.
WITH counts AS (
    SELECT product_id, count(*) AS order_count,
           count(DISTINCT (week_start, customer_id)) AS customer_weeks
    FROM {recent_lines}
    GROUP BY product_id
)
SELECT product_id, total_units, order_count, customer_weeks, default_code AS code, description,
       cls, avg_weekly
FROM counts
JOIN {rotation_classes} USING (product_id)
JOIN {cleaned_master} USING (product_id)
WHERE default_code NOT IN ('', 'REVISAR') AND description NOT IN ('', 'REVISAR')
ORDER BY order_count DESC
