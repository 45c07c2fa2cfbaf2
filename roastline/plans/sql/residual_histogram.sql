, bounds AS (
  SELECT count(residual) AS n,
         CASE WHEN min(residual) = max(residual) THEN min(residual) - 0.5 ELSE min(residual) END AS lo,
         CASE WHEN min(residual) = max(residual) THEN max(residual) + 0.5 ELSE max(residual) END AS hi
  FROM residuals
),
binned AS (
  SELECT least(CAST(floor((r.residual - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER) + 1, 10) AS bin
  FROM residuals r CROSS JOIN bounds b WHERE r.residual IS NOT NULL
)
SELECT CAST(k AS INTEGER) AS bin, b.lo + (k - 1) * ((b.hi - b.lo) / 10.0) AS bin_low,
       b.lo + k * ((b.hi - b.lo) / 10.0) AS bin_high,
       CAST((SELECT count(*) FROM binned WHERE bin = k) AS BIGINT) AS count,
       (SELECT count(*) FROM binned WHERE bin = k) / (b.n * ((b.hi - b.lo) / 10.0)) AS density
FROM bounds b, range(1, 11) AS t(k)
WHERE b.n > 0
