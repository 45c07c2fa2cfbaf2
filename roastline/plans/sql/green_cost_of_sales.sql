SELECT channel, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       sum(lbs) AS lbs,
       sum(lbs) FILTER (WHERE lbs IS NOT NULL AND cost IS NOT NULL) AS costed_lbs,
       sum(lbs * cost) FILTER (WHERE lbs IS NOT NULL AND cost IS NOT NULL) AS green_cost,
       CAST(count(*) FILTER (WHERE lbs IS NULL OR cost IS NULL) AS BIGINT) AS uncosted_rows
FROM fact WHERE channel IS NOT NULL
GROUP BY ALL
