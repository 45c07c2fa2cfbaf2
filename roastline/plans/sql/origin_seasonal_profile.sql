, origin_sums AS (
  SELECT origin, last_day(CAST(created_at AS DATE)) AS month_end, sum(lbs) AS lbs
  FROM fact WHERE channel = 'b2b' AND origin IS NOT NULL GROUP BY ALL
),
origin_points AS (
  SELECT o.origin, s.month_end, coalesce(m.lbs, 0.0) AS lbs
  FROM (SELECT DISTINCT origin FROM origin_sums) o CROSS JOIN series s
  LEFT JOIN origin_sums m ON m.origin = o.origin AND m.month_end = s.month_end
),
profile AS (
  SELECT origin, CAST(month(month_end) AS INTEGER) AS month_of_year, count(*) AS n, avg(lbs) AS mean_lbs,
         stddev_samp(lbs) AS sd_lbs
  FROM origin_points GROUP BY 1, 2
)
SELECT origin, month_of_year, CAST(n AS BIGINT) AS n, mean_lbs, sd_lbs,
       mean_lbs - 1.96 * sd_lbs / sqrt(n) AS ci_low, mean_lbs + 1.96 * sd_lbs / sqrt(n) AS ci_high
FROM profile
