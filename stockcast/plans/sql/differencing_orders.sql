-- The KPSS test of each fast mover's demand for a stable level.
WITH centred AS (
    SELECT product_id, t, n, units, floor(4 * (n / 100) ** 0.25)::INT AS lags,
           units - avg(units) OVER (PARTITION BY product_id) AS e
    FROM {smoothed_panel}
), variances AS (
    SELECT a.product_id, sum((1 - abs(a.t - b.t) / (a.lags + 1)) * a.e * b.e / a.n) AS long_run
    FROM centred a
    JOIN centred b ON a.product_id = b.product_id AND abs(a.t - b.t) <= a.lags
    GROUP BY a.product_id
)
SELECT product_id, lags,
       if(min(units) < max(units), sum(total ** 2) / n ** 2 / long_run, NULL) AS statistic,
       if(statistic > 0.463, 1, 0) AS d
FROM (SELECT *, sum(e) OVER (PARTITION BY product_id ORDER BY t) AS total FROM centred)
JOIN variances USING (product_id)
GROUP BY product_id, lags, n, long_run
