SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       origin, blend, roast_level, type, sum(lbs) AS sales, avg(unit_price) AS unit_price
FROM fact
WHERE channel = 'b2b' AND created_at IS NOT NULL AND source IS NOT NULL AND origin IS NOT NULL AND blend IS NOT NULL
  AND roast_level IS NOT NULL AND type IS NOT NULL AND unit_price IS NOT NULL AND lbs IS NOT NULL
GROUP BY ALL
