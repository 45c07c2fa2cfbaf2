SELECT line_id, created_at, created_ts,
       created_ts >= TIMESTAMP '2015-01-01 00:00:00' AND created_ts < TIMESTAMP '2017-09-01 00:00:00' AS in_window
FROM lines
