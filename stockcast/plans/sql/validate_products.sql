-- Every master row with the verdict of cleaning; kept rows carry their repaired values.
WITH raw AS (
    SELECT product_id, default_code, description, vendor_id,
           if(multiple::TEXT = 'nan', NULL, multiple) AS pack,
           if(sale_delay::TEXT = 'nan', NULL, sale_delay) AS days
    FROM products
), assessed AS (
    SELECT *, CASE WHEN default_code IS NULL THEN 'no_code' WHEN vendor_id IS NULL THEN 'no_vendor'
                   WHEN pack IS NULL THEN 'no_multiple' WHEN days IS NULL THEN 'no_lead_time'
                   WHEN days > 365 THEN 'long_lead_time' ELSE 'kept' END AS verdict
    FROM raw
)
SELECT product_id, default_code, description, vendor_id,
       if(verdict = 'kept' AND pack = 0, 1, pack) AS multiple,
       if(verdict = 'kept' AND days <= 10, 11, days) AS sale_delay,
       verdict,
       verdict = 'kept' AND (pack = 0 OR days <= 10) AS adjusted
FROM assessed
