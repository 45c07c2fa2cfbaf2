SELECT sku_index, first_row_ord, item_name, origin, blend FROM families
