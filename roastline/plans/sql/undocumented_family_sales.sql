, members AS (
  SELECT sku_index, count(*) AS skus, count(unit_lbs) AS weighted_skus FROM dim WHERE NOT documented GROUP BY sku_index
),
family_skus AS (SELECT DISTINCT sku, sku_index FROM dim WHERE NOT documented),
sales AS (
  SELECT s.sku_index, count(*) AS lines, sum(f.lbs) AS lbs, min(f.created_at) AS first_sale, max(f.created_at) AS last_sale
  FROM fact f JOIN family_skus s USING (sku) GROUP BY s.sku_index
)
SELECT f.sku_index, f.origin, CAST(coalesce(m.skus, 0) AS BIGINT) AS skus,
       CAST(coalesce(m.weighted_skus, 0) AS BIGINT) AS weighted_skus,
       CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, coalesce(s.lbs, 0.0) AS lbs, s.first_sale, s.last_sale
FROM families f LEFT JOIN members m USING (sku_index) LEFT JOIN sales s USING (sku_index)
