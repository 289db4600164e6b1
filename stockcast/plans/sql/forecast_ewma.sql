-- The exponentially smoothed level of every fast mover, with its backtest error.
SELECT * EXCLUDE (model) FROM {cheap_models} WHERE model = 'EWM'
