, order_days AS (
  SELECT customer_id, CAST(created_at AS DATE) AS day, sum(lbs) AS lbs
  FROM fact WHERE channel = 'b2b' AND customer_id IS NOT NULL AND quantity > 0 AND created_at < TIMESTAMP '2017-09-01'
  GROUP BY ALL
),
gaps AS (SELECT *, CAST(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS gap FROM order_days)
SELECT customer_id, count(*) AS order_days, max(day) AS last_order, median(gap) AS usual_gap, max(gap) AS longest_gap,
       CAST(DATE '2017-09-01' - max(day) AS INTEGER) AS days_silent,
       (DATE '2017-09-01' - max(day)) / median(gap) AS lateness, sum(lbs) / count(*) AS lbs_per_order_day
FROM gaps GROUP BY customer_id
