, statuses AS (
  SELECT * FROM (VALUES ('documented'), ('inferred_origin'), ('unknown_origin')) AS t(status)
),
status_rows AS (
  SELECT CASE WHEN documented THEN 'documented' WHEN origin = 'Unknown' THEN 'unknown_origin'
              ELSE 'inferred_origin' END AS status, *
  FROM dim
),
status_counts AS (
  SELECT status, count(*) AS skus, count(DISTINCT sku_index) AS families,
         count(*) FILTER (WHERE unit_lbs IS NULL) AS no_weight,
         count(*) FILTER (WHERE multipack AND base_lbs IS NOT NULL) AS four_pack
  FROM status_rows GROUP BY status
)
SELECT s.status,
       CAST(coalesce(c.skus, 0) AS BIGINT) AS skus, CAST(coalesce(c.families, 0) AS BIGINT) AS families,
       CAST(coalesce(c.no_weight, 0) AS BIGINT) AS no_weight, CAST(coalesce(c.four_pack, 0) AS BIGINT) AS four_pack,
       CAST(coalesce(c.skus, 0) AS DOUBLE) / nullif((SELECT count(*) FROM dim), 0) AS share
FROM statuses s LEFT JOIN status_counts c USING (status)
