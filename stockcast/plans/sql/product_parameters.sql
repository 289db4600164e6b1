-- Code, lead time and order multiple of each usable product.
SELECT product_id, default_code, sale_delay, multiple FROM {cleaned_master}
