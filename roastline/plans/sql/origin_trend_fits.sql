, origin_sums AS (
  SELECT origin, last_day(CAST(created_at AS DATE)) AS month_end, sum(lbs) AS lbs
  FROM fact WHERE channel = 'b2b' AND origin IS NOT NULL GROUP BY ALL
),
origin_points AS (
  SELECT o.origin, CAST(s.elapsed_month AS DOUBLE) AS x, coalesce(m.lbs, 0.0) AS y
  FROM (SELECT DISTINCT origin FROM origin_sums) o CROSS JOIN series s
  LEFT JOIN origin_sums m ON m.origin = o.origin AND m.month_end = s.month_end
),
origin_means AS (
  SELECT origin, sum(y) AS lbs, count(*) AS n, avg(x) AS mx, avg(y) AS my,
         min(x) = max(x) AS x_const, min(y) = max(y) AS y_const
  FROM origin_points GROUP BY origin
),
origin_coef AS (
  SELECT m.origin, m.lbs, m.n, m.mx, m.my, m.y_const,
         CASE WHEN m.n < 2 THEN NULL WHEN m.x_const THEN 0.0
              ELSE sum((p.x - m.mx) * (p.y - m.my)) / sum((p.x - m.mx) * (p.x - m.mx)) END AS slope,
         sum((p.y - m.my) * (p.y - m.my)) AS ss_tot
  FROM origin_means m JOIN origin_points p USING (origin)
  GROUP BY m.origin, m.lbs, m.n, m.mx, m.my, m.x_const, m.y_const
)
SELECT c.origin, c.lbs, CAST(c.n AS BIGINT) AS n, c.slope, c.my - c.slope * c.mx AS intercept,
       CASE WHEN c.n >= 2 THEN CASE WHEN c.y_const THEN 0.0
            ELSE sum(power(p.y - (c.my - c.slope * c.mx + c.slope * p.x), 2)) END / c.n END AS mse,
       CASE WHEN c.n >= 2 THEN CASE WHEN c.y_const THEN 1.0
            ELSE 1 - sum(power(p.y - (c.my - c.slope * c.mx + c.slope * p.x), 2)) / c.ss_tot END END AS r2
FROM origin_coef c JOIN origin_points p USING (origin)
GROUP BY c.origin, c.lbs, c.n, c.slope, c.mx, c.my, c.y_const, c.ss_tot
