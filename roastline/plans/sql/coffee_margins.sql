, means AS (SELECT origin, avg(cost) AS mean_cost FROM catalog WHERE origin IS NOT NULL GROUP BY origin),
valued AS (
  SELECT channel, year(created_at) AS year, sku_index, lbs,
         coalesce(price * quantity, line_item_net_sales) AS list_value,
         coalesce(line_item_net_sales, price * quantity) AS net_value,
         lbs * coalesce(cost, mean_cost) AS green
  FROM fact LEFT JOIN means USING (origin) WHERE channel IS NOT NULL
)
SELECT channel, CAST(year AS INTEGER) AS year, sku_index, sum(lbs) AS lbs, sum(list_value) AS list_sales, sum(net_value) AS net_sales,
       sum(CASE WHEN green IS NOT NULL THEN net_value END) AS costed_sales,
       sum(CASE WHEN net_value IS NOT NULL THEN green END) AS green_cost,
       sum(CASE WHEN green IS NOT NULL THEN net_value END) - sum(CASE WHEN net_value IS NOT NULL THEN green END) AS margin
FROM valued GROUP BY ALL
