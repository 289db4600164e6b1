-- All moves, with a missing quantity as 0 and the Monday of their date.
SELECT *,
       if(product_qty::TEXT <> 'nan', product_qty, 0) AS qty,
       date_trunc('week', move_date)::DATE AS week
FROM movements
