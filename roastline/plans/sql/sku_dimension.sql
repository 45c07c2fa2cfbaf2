SELECT row_ord, sku, sub_name, origin, roast_level, type, blend, cost, geisha, microlot, unit_lbs FROM dim
