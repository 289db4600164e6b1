-- Four weeks forecast with the better of the two cheap models.
SELECT product_id, week_start, forecast, model, round_even(m.mse * 100, 0) / 100 AS mse
FROM {cheap_models} m
QUALIFY row_number() OVER (
    PARTITION BY product_id, week_start ORDER BY m.mse * if(model = 'MA', 1, 1 + 1e-9), model DESC
) = 1
