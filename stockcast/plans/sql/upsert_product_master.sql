-- The cleaned master after all revisions have been applied.
WITH winners AS (
    SELECT * FROM product_revisions
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC, rev_id DESC) = 1
)
SELECT cleaned.*, rev_id
FROM (WITH products AS (FROM winners) FROM {cleaned_master}) cleaned
JOIN winners USING (product_id)
UNION ALL
SELECT *, NULL FROM {cleaned_master} ANTI JOIN winners USING (product_id)
