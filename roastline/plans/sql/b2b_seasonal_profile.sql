, profile AS (
  SELECT CAST(month(month_end) AS INTEGER) AS month_of_year, count(*) AS n, avg(lbs) AS mean_lbs,
         stddev_samp(lbs) AS sd_lbs
  FROM monthly_b2b GROUP BY 1
)
SELECT month_of_year, CAST(n AS BIGINT) AS n, mean_lbs, sd_lbs,
       mean_lbs - 1.96 * sd_lbs / sqrt(n) AS ci_low, mean_lbs + 1.96 * sd_lbs / sqrt(n) AS ci_high
FROM profile
