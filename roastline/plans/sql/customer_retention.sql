, bought AS (
  SELECT channel, customer_id, date_trunc('month', created_at) AS month, lbs FROM fact
  WHERE channel IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0
),
cohorts AS (SELECT channel, customer_id, min(month) AS cohort FROM bought GROUP BY ALL),
sizes AS (SELECT channel, cohort, count(*) AS customers FROM cohorts GROUP BY ALL),
months AS (
  SELECT channel, cohort, customers, unnest(generate_series(CAST(cohort AS TIMESTAMP), TIMESTAMP '2017-08-01', INTERVAL 1 MONTH)) AS month
  FROM sizes
),
seen AS (
  SELECT channel, cohort, month, count(DISTINCT customer_id) AS buyers, sum(lbs) AS lbs
  FROM bought JOIN cohorts USING (channel, customer_id) GROUP BY ALL
)
SELECT channel, last_day(CAST(cohort AS DATE)) AS cohort_month,
       CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       customers, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / customers AS retention, coalesce(lbs, 0.0) AS lbs
FROM months LEFT JOIN seen USING (channel, cohort, month)
