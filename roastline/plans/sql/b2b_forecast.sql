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
)
SELECT m.month_number, strftime(make_date(2018, m.month_number, 1), '%b') AS month, m.elapsed_month,
       c.c_intercept + c.c_slope * m.elapsed_month AS predicted_customers,
       c.l_intercept + c.l_slope * (c.c_intercept + c.c_slope * m.elapsed_month) AS monthly_sales_forecast
FROM months m CROSS JOIN coef c
