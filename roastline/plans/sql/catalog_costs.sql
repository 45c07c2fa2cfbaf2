SELECT sku_index, origin, cost_text, cost,
       CASE WHEN cost IS NULL THEN NULL
            WHEN listed_cost IS NOT NULL THEN 'listed'
            WHEN origin_mean_cost IS NOT NULL THEN 'origin_mean'
            WHEN fallback_cost IS NOT NULL THEN 'fallback' END AS cost_source
FROM catalog
