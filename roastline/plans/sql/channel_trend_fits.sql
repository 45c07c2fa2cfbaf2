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
trend_points AS (
  SELECT channel, month_end, CAST(row_number() OVER (PARTITION BY channel ORDER BY month_end) AS DOUBLE) AS x, lbs AS y
  FROM channel_monthly
),
trend_means AS (
  SELECT channel, min(month_end) AS first_month, count(*) AS n, avg(x) AS mx, avg(y) AS my,
         min(x) = max(x) AS x_const, min(y) = max(y) AS y_const
  FROM trend_points GROUP BY channel
),
trend_coef AS (
  SELECT m.channel, m.first_month, m.n, m.mx, m.my, m.y_const,
         CASE WHEN m.n < 2 THEN NULL WHEN m.x_const THEN 0.0
              ELSE sum((p.x - m.mx) * (p.y - m.my)) / sum((p.x - m.mx) * (p.x - m.mx)) END AS slope,
         sum((p.y - m.my) * (p.y - m.my)) AS ss_tot
  FROM trend_means m JOIN trend_points p USING (channel)
  GROUP BY m.channel, m.first_month, m.n, m.mx, m.my, m.x_const, m.y_const
),
trend_fits AS (
  SELECT c.channel, c.first_month, CAST(c.n AS BIGINT) AS n, c.slope, c.my - c.slope * c.mx AS intercept,
         CASE WHEN c.n >= 2 THEN CASE WHEN c.y_const THEN 0.0
              ELSE sum(power(p.y - (c.my - c.slope * c.mx + c.slope * p.x), 2)) END / c.n END AS mse,
         CASE WHEN c.n >= 2 THEN CASE WHEN c.y_const THEN 1.0
              ELSE 1 - sum(power(p.y - (c.my - c.slope * c.mx + c.slope * p.x), 2)) / c.ss_tot END END AS r2
  FROM trend_coef c JOIN trend_points p USING (channel)
  GROUP BY c.channel, c.first_month, c.n, c.slope, c.mx, c.my, c.y_const, c.ss_tot
)
SELECT channel, first_month, n, slope, intercept, mse, r2 FROM trend_fits
