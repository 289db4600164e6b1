-- Each product's vendor, order multiple and lead time over time.
WITH exported AS (
    SELECT product_id, exported_at, rev_id, vendor_id,
           if(multiple::TEXT = 'nan', NULL, multiple) AS multiple,
           if(sale_delay::TEXT = 'nan', NULL, sale_delay) AS sale_delay
    FROM product_revisions
    WHERE product_id IS NOT NULL
    QUALIFY rev_id = max(rev_id) OVER (PARTITION BY product_id, exported_at)
), versions AS (
    SELECT * FROM exported
    QUALIFY (product_id, vendor_id, multiple, sale_delay) IS DISTINCT FROM
            lag((product_id, vendor_id, multiple, sale_delay)) OVER (ORDER BY product_id, exported_at)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, rev_id, vendor_id, multiple,
       sale_delay, exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY exported_at)
