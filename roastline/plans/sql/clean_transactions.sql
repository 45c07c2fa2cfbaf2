SELECT line_id, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id
FROM cleaned
