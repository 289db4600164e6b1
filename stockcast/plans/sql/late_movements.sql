-- How many moves arrived how many weeks behind the latest week seen up to their row.
WITH delays AS (
    SELECT qty, ((max(week) OVER (ORDER BY src_row) - week) // 7)::INT AS weeks_late
    FROM {moves}
    WHERE week IS NOT NULL
)
SELECT weeks_late, count(*) AS moves, sum(qty) AS units,
       sum(count(*)) OVER (ORDER BY weeks_late) / sum(count(*)) OVER () AS cumulative_share
FROM delays
GROUP BY weeks_late
