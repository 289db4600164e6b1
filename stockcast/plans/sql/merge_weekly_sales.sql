-- What the newest week's batch of moves changes in weekly sales.
WITH batch AS (
    SELECT min(src_row) AS first_row FROM {moves} WHERE week = (SELECT max(week) FROM {moves})
), loaded AS (
    SELECT * FROM movements WHERE coalesce(src_row < (SELECT first_row FROM batch), true)
)
SELECT product_id, week_start,
       CASE WHEN earlier.units IS NULL THEN 'inserted' WHEN merged.units IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       earlier.units AS old_units, merged.units, merged.customers, merged.order_count
FROM (WITH movements AS (FROM loaded) FROM {weekly_sales}) earlier
FULL JOIN {weekly_sales} merged USING (product_id, week_start)
WHERE (earlier.units, earlier.customers, earlier.order_count)
      IS DISTINCT FROM (merged.units, merged.customers, merged.order_count)
