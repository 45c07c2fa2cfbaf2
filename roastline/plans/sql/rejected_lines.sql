, sku_status AS (SELECT sku, bool_or(unit_lbs IS NOT NULL) AS weighted FROM dim GROUP BY sku),
loose AS (
  SELECT lower(regexp_replace(sku, '[ \t.-]', '', 'g')) AS key, min(sku) AS suggested_sku
  FROM dim WHERE unit_lbs IS NOT NULL GROUP BY 1 HAVING count(DISTINCT sku) = 1 AND key <> ''
),
judged AS (
  SELECT l.*,
         CASE WHEN quantity = 0 THEN 'zero_quantity'
              WHEN created_ts IS NULL THEN 'bad_date'
              WHEN created_ts < TIMESTAMP '2015-01-01 00:00:00' OR created_ts >= TIMESTAMP '2017-09-01 00:00:00' THEN 'outside_window'
              WHEN weighted IS NULL THEN 'unknown_sku'
              WHEN NOT weighted THEN 'no_weight' END AS reason
  FROM lines l LEFT JOIN sku_status USING (sku)
)
SELECT line_id, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id, reason, suggested_sku
FROM judged LEFT JOIN loose ON reason = 'unknown_sku' AND lower(regexp_replace(sku, '[ \t.-]', '', 'g')) = loose.key
WHERE reason IS NOT NULL
