-- Header, rows and distinct products of each of the five reports.
WITH chart AS (
    SELECT product_id, 14 + if(count(*) >= 18, 4, 0) AS weeks
    FROM {demand_panel}
    GROUP BY product_id
)
SELECT 'rotation' AS report,
       'product_id,stock,reserved_quantity,semanas_con_venta,ventas_totales,avg_semanal,cls,ultima_venta,code,desc'
           AS header,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count
FROM {rotation_report}
UNION ALL
SELECT 'forecast_chart', 'product_id,semana_fecha,valor,tipo,modelo,code,desc',
       coalesce(sum(weeks), 0)::BIGINT, count(DISTINCT product_id)
FROM chart LEFT JOIN {cleaned_master} USING (product_id)
UNION ALL
SELECT 'productos_params', 'product_id,default_code,sale_delay,multiple',
       count(*), count(DISTINCT product_id)
FROM {product_parameters}
UNION ALL
SELECT 'stock_almacen', 'product_id,wh_id,on_hand,reserved_quantity,almacen',
       count(*), count(DISTINCT product_id)
FROM {warehouse_stock}
UNION ALL
SELECT 'ventas_top',
       'product_id,ventas_totales,frecuencia_venta,clientes_unicos,code,desc,cls,avg_semanal',
       count(*), count(DISTINCT product_id)
FROM {sales_ranking}
