, ks AS (
  SELECT elapsed_month AS k FROM series
  WHERE elapsed_month >= 12 AND elapsed_month < (SELECT count(*) FROM series)
),
train AS (
  SELECT ks.k, 'c' AS model, CAST(s.elapsed_month AS DOUBLE) AS x, CAST(s.customers AS DOUBLE) AS y
  FROM ks JOIN series s ON s.elapsed_month <= ks.k WHERE s.customers IS NOT NULL
  UNION ALL
  SELECT ks.k, 'l', CAST(s.customers AS DOUBLE), s.lbs
  FROM ks JOIN series s ON s.elapsed_month <= ks.k WHERE s.customers IS NOT NULL AND s.lbs IS NOT NULL
),
train_means AS (
  SELECT k, model, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS x_const
  FROM train GROUP BY k, model
),
train_fits AS (
  SELECT m.k, m.model,
         CASE WHEN m.n < 2 THEN NULL WHEN m.x_const THEN 0.0
              ELSE sum((t.x - m.mx) * (t.y - m.my)) / sum((t.x - m.mx) * (t.x - m.mx)) END AS slope,
         m.my, m.mx
  FROM train_means m JOIN train t USING (k, model)
  GROUP BY m.k, m.model, m.n, m.mx, m.my, m.x_const
),
coef AS (
  SELECT ks.k,
         max(CASE WHEN f.model = 'c' THEN f.slope END) AS c_slope,
         max(CASE WHEN f.model = 'c' THEN f.my - f.slope * f.mx END) AS c_intercept,
         max(CASE WHEN f.model = 'l' THEN f.slope END) AS l_slope,
         max(CASE WHEN f.model = 'l' THEN f.my - f.slope * f.mx END) AS l_intercept
  FROM ks LEFT JOIN train_fits f USING (k) GROUP BY ks.k
)
SELECT s.month_end, CAST(c.k AS BIGINT) AS train_months, s.lbs AS actual_lbs,
       c.l_intercept + c.l_slope * (c.c_intercept + c.c_slope * (c.k + 1)) AS forecast_lbs,
       s.lbs - (c.l_intercept + c.l_slope * (c.c_intercept + c.c_slope * (c.k + 1))) AS error
FROM coef c JOIN series s ON s.elapsed_month = c.k + 1
