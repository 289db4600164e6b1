-- The chances of moving from one class to another within 1, 4 and 13 weeks.
WITH classes AS {weekly_classes}
SELECT weeks_ahead, early.cls AS from_cls, late.cls AS to_cls, count(*) AS product_weeks,
       count(*) / sum(count(*)) OVER (PARTITION BY weeks_ahead, early.cls) AS share
FROM (SELECT *, unnest([1, 4, 13]) AS weeks_ahead FROM classes) early
JOIN classes late
  ON late.product_id = early.product_id AND late.week_start = early.week_start + 7 * weeks_ahead
GROUP BY weeks_ahead, early.cls, late.cls
