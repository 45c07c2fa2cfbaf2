SELECT line_id, sku, source, unit_type, channel FROM fact
