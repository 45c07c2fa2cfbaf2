SELECT row_ord, sku, size_code, unit_lbs FROM dim
