SELECT sku_index, sku_index_length, category, class, subclass, sub_name, origin, roast_level, type,
       blend, cost, geisha, microlot
FROM catalog
