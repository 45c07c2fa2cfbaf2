SELECT line_id, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id,
       sub_name, origin, roast_level, type, blend, cost, geisha, microlot, unit_lbs, lbs, unit_price
FROM fact
