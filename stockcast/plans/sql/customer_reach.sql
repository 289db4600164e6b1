-- Each product's distinct recent customers, and its dependence on the main one.
WITH per_customer AS (
    SELECT product_id, customer_id, count(*) AS lines, count(DISTINCT week_start) AS weeks
    FROM {recent_lines}
    GROUP BY product_id, customer_id
)
SELECT product_id, count(*) AS customers, sum(weeks)::BIGINT AS customer_weeks,
       count(*) FILTER (weeks >= 2) AS repeat_customers,
       first(customer_id ORDER BY lines DESC, customer_id) AS top_customer_id,
       max(lines) / sum(lines) AS top_share
FROM per_customer
GROUP BY product_id
