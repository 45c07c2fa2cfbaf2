SELECT row_ord, sku, sku_index, CAST(sku_index_length AS INTEGER) AS sku_index_length, documented
FROM resolved
