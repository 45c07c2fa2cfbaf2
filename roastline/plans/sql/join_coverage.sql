, joined AS (
  SELECT t.line_id, d.unit_lbs FROM dated t LEFT JOIN dim d ON t.sku = d.sku
)
SELECT CAST((SELECT count(*) FROM dated) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE unit_lbs IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE unit_lbs IS NULL) AS BIGINT) AS unmatched_rows,
       100.0 * count(*) FILTER (WHERE unit_lbs IS NOT NULL) / nullif((SELECT count(*) FROM dated), 0) AS matched_pct
FROM joined
