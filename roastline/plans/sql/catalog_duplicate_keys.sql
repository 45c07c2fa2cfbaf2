SELECT r.sku_index, count(*) AS rows, count(DISTINCT r.header_row) AS header_rows,
       count(DISTINCT r.detail_row) AS detail_rows,
       any_value(k.header_row) AS kept_header_row, any_value(k.detail_row) AS kept_detail_row
FROM catalog_rows r JOIN catalog_kept k USING (sku_index)
WHERE r.sku_index IS NOT NULL
GROUP BY r.sku_index
HAVING count(*) > 1
