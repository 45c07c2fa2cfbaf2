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
points AS (
  SELECT channel, month_end, lbs,
         CAST(row_number() OVER (PARTITION BY channel ORDER BY month_end) AS BIGINT) AS pos,
         count(*) OVER (PARTITION BY channel) AS months
  FROM channel_monthly
),
ks AS (SELECT channel, pos AS k FROM points WHERE pos >= 12 AND pos < months),
train AS (
  SELECT ks.channel, ks.k, CAST(p.pos AS DOUBLE) AS x, p.lbs AS y
  FROM ks JOIN points p ON p.channel = ks.channel AND p.pos <= ks.k
),
train_means AS (
  SELECT channel, k, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS x_const
  FROM train GROUP BY channel, k
),
train_fits AS (
  SELECT m.channel, m.k,
         CASE WHEN m.n < 2 THEN NULL WHEN m.x_const THEN 0.0
              ELSE sum((t.x - m.mx) * (t.y - m.my)) / sum((t.x - m.mx) * (t.x - m.mx)) END AS slope,
         m.mx, m.my
  FROM train_means m JOIN train t USING (channel, k)
  GROUP BY m.channel, m.k, m.n, m.mx, m.my, m.x_const
)
SELECT f.channel, p.month_end, CAST(f.k AS BIGINT) AS train_months, p.lbs AS actual_lbs,
       (f.my - f.slope * f.mx) + f.slope * (f.k + 1) AS forecast_lbs,
       p.lbs - ((f.my - f.slope * f.mx) + f.slope * (f.k + 1)) AS error
FROM train_fits f JOIN points p ON p.channel = f.channel AND p.pos = f.k + 1
