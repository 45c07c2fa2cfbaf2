SELECT sku, channel, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, sum(quantity) AS quantity, sum(lbs) AS lbs
FROM fact WHERE channel IS NOT NULL
GROUP BY ALL
