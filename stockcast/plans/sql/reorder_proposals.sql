-- A purchase quantity for each fast mover whose stock will not last the lead time.
WITH terms AS (
    SELECT product_id, vendor_id, sale_delay, if(multiple < 0, 1, multiple) AS pack
    FROM {cleaned_master}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_delay, vendor_id, multiple) = 1
), needs AS (
    SELECT product_id, vendor_id, sale_delay, pack AS multiple, forecast AS weekly_forecast,
           coalesce(s.available, 0) AS available,
           round(forecast * sale_delay / 7 - coalesce(s.available, 0), 6) AS need
    FROM (SELECT DISTINCT product_id, forecast FROM {forecast_demand_fast})
    JOIN terms USING (product_id)
    LEFT JOIN {stock_totals} s USING (product_id)
)
SELECT *, ceil(round(need / multiple, 11)) * multiple AS order_qty FROM needs WHERE need > 0
