-- Class, stock, last sale and labels of every stocked or fast-moving product.
SELECT w.*, coalesce(default_code, 'REVISAR') AS code,
       coalesce(description, 'REVISAR') AS description
FROM {watched_products} w
LEFT JOIN {cleaned_master} USING (product_id)
