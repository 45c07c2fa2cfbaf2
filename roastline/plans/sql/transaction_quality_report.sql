, known AS (SELECT DISTINCT sku FROM observed_skus),
weighted AS (SELECT sku, count(unit_lbs) AS weighted_rows FROM dim GROUP BY sku),
flags AS (
  SELECT l.*, k.sku IS NOT NULL AS known_sku, coalesce(w.weighted_rows, 0) AS weighted_rows,
         CASE WHEN quantity <> 0 THEN line_item_net_sales / quantity END AS fill
  FROM lines l LEFT JOIN known k USING (sku) LEFT JOIN weighted w USING (sku)
),
copies AS (
  SELECT count(*) - 1 AS extra FROM transaction_lines
  GROUP BY line_id, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id
),
checks AS (
  SELECT 'total' AS "check", count(*) AS rows FROM flags
  UNION ALL SELECT 'repeated_row', coalesce(sum(extra), 0) FROM copies
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE created_ts IS NULL) FROM flags
  UNION ALL SELECT 'outside_window', count(*) FILTER (WHERE created_ts < TIMESTAMP '2015-01-01 00:00:00'
                                                 OR created_ts >= TIMESTAMP '2017-09-01 00:00:00') FROM flags
  UNION ALL SELECT 'zero_quantity', count(*) FILTER (WHERE quantity = 0) FROM flags
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM flags
  UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM flags
  UNION ALL SELECT 'price_filled', count(*) FILTER (WHERE price IS NULL AND fill IS NOT NULL) FROM flags
  UNION ALL SELECT 'price_missing', count(*) FILTER (WHERE price IS NULL AND fill IS NULL) FROM flags
  UNION ALL SELECT 'unknown_sku', count(*) FILTER (WHERE NOT known_sku) FROM flags
  UNION ALL SELECT 'no_weight', count(*) FILTER (WHERE known_sku AND weighted_rows = 0) FROM flags
  UNION ALL SELECT 'no_channel', count(*) FILTER (WHERE NOT (
      coalesce(source IN ('DTC', 'Retail'), false) OR coalesce(source = 'Wholesale', false))) FROM flags
)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks
