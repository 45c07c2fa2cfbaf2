, r AS (SELECT residual AS v FROM residuals WHERE residual IS NOT NULL),
stats AS (
  SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
         stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h
  FROM r
),
grid AS (
  SELECT CAST(i AS INTEGER) AS i, (lo - 3 * h) + i * ((hi - lo + 6 * h) / 99.0) AS x, n, h
  FROM stats, range(0, 100) AS g(i) WHERE n >= 2 AND s > 0
)
SELECT g.i, g.x, sum(exp(-((g.x - r.v) / g.h) * ((g.x - r.v) / g.h) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g CROSS JOIN r
GROUP BY g.i, g.x, g.n, g.h
