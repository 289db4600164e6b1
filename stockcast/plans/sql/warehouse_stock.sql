-- Every inventory row, with a label for its warehouse.
SELECT product_id, wh_id, if(on_hand::TEXT = 'nan', NULL, on_hand) AS on_hand,
       if(reserved_quantity::TEXT = 'nan', NULL, reserved_quantity) AS reserved_quantity,
       'Almacén ' || wh_id AS warehouse
FROM inventory
