, firsts AS (
  SELECT * FROM (
    SELECT customer_id, log_id AS first_log, created_ts AS first_ts,
           row_number() OVER (PARTITION BY customer_id ORDER BY log_id) AS rn
    FROM customer_rows WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT r.*, f.first_log, f.first_ts,
         lag(r.created_ts) OVER (ORDER BY r.log_id) AS prev_ts
  FROM customer_rows r LEFT JOIN firsts f USING (customer_id)
),
checks AS (
  SELECT 'total' AS "check", count(*) AS rows FROM flagged
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE created_ts IS NULL) FROM flagged
  UNION ALL SELECT 'outside_window', count(*) FILTER (WHERE created_ts < TIMESTAMP '2015-01-01 00:00:00'
                                                 OR created_ts >= TIMESTAMP '2017-09-01 00:00:00') FROM flagged
  UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM flagged
  UNION ALL SELECT 'repeat_customer', count(*) FILTER (WHERE log_id > first_log) FROM flagged
  UNION ALL SELECT 'earlier_repeat', count(*) FILTER (WHERE log_id > first_log AND created_ts < first_ts) FROM flagged
  UNION ALL SELECT 'late_row', count(*) FILTER (WHERE created_ts < prev_ts) FROM flagged
)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks
