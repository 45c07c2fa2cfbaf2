, channel_sums AS (
  SELECT channel, last_day(CAST(created_at AS DATE)) AS month_end, sum(lbs) AS lbs, count(*) AS lines
  FROM fact WHERE channel IS NOT NULL GROUP BY ALL
),
channel_calendar AS (
  SELECT channel, last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
                                  date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM channel_sums GROUP BY channel
),
channel_monthly AS (
  SELECT c.channel, c.month_end, coalesce(s.lbs, 0.0) AS lbs, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines
  FROM channel_calendar c LEFT JOIN channel_sums s USING (channel, month_end)
),
profile AS (
  SELECT channel, CAST(month(month_end) AS INTEGER) AS month_of_year, count(*) AS n, avg(lbs) AS mean_lbs,
         stddev_samp(lbs) AS sd_lbs
  FROM channel_monthly GROUP BY 1, 2
)
SELECT channel, month_of_year, CAST(n AS BIGINT) AS n, mean_lbs, sd_lbs,
       mean_lbs - 1.96 * sd_lbs / sqrt(n) AS ci_low, mean_lbs + 1.96 * sd_lbs / sqrt(n) AS ci_high
FROM profile
