, weighted AS (
  SELECT sku, count(unit_lbs) AS weighted_rows FROM dim GROUP BY sku
)
SELECT t.sku, count(*) AS lines, sum(t.quantity) AS quantity, any_value(w.sku IS NOT NULL) AS in_dimension
FROM dated t LEFT JOIN weighted w USING (sku)
WHERE coalesce(w.weighted_rows, 0) = 0
GROUP BY t.sku
