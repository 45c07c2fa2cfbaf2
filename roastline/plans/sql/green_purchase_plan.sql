, coef AS (
  SELECT max(CASE WHEN model = 'customers_on_month' THEN slope END) AS c_slope,
         max(CASE WHEN model = 'customers_on_month' THEN intercept END) AS c_intercept,
         max(CASE WHEN model = 'lbs_on_customers' THEN slope END) AS l_slope,
         max(CASE WHEN model = 'lbs_on_customers' THEN intercept END) AS l_intercept
  FROM model_fits
),
start AS (SELECT min(month_end) AS first_month FROM series),
months AS (
  SELECT CAST(g AS INTEGER) AS month_number,
         CAST(12 * (2018 - year(first_month)) + (g - month(first_month)) + 1 AS BIGINT) AS elapsed_month
  FROM start, range(1, 13) AS r(g)
),
sold AS (
  SELECT origin, month(created_at) AS month_number, coalesce(sum(lbs), 0.0) AS lbs
  FROM fact WHERE channel = 'b2b' AND origin IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT m.month_number, o.origin, m.elapsed_month, coalesce(s.lbs, 0.0) AS lbs,
         sum(coalesce(s.lbs, 0.0)) OVER (PARTITION BY m.month_number) AS total
  FROM months m CROSS JOIN (SELECT DISTINCT origin FROM sold) o LEFT JOIN sold s USING (month_number, origin)
),
planned AS (
  SELECT s.month_number, s.origin, CASE WHEN total > 0 THEN lbs / total END AS share,
         c.l_intercept + c.l_slope * (c.c_intercept + c.c_slope * s.elapsed_month) AS sales
  FROM shares s CROSS JOIN coef c
)
SELECT month_number, origin, share, sales * share AS planned_lbs, cost_per_lb, sales * share * cost_per_lb AS planned_cost
FROM planned LEFT JOIN (SELECT origin, avg(cost) AS cost_per_lb FROM catalog GROUP BY origin) USING (origin)
