-- Shared steps of the reference statements, in DuckDB SQL over the input tables.
-- Each statement is "WITH" + this text + a query's own text (which may add CTEs).
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars),
hdr AS (
  SELECT row_ord AS header_row, category, class, subclass, sub_name
  FROM sku_header WHERE subclass IS NOT NULL
),
det AS (
  SELECT row_ord AS detail_row, subclass AS detail_subclass, origin, roast_level, type, cost AS cost_text
  FROM sku_detail WHERE subclass IS NOT NULL
),
catalog_rows AS (
  SELECT h.header_row, h.category, h.class, h.subclass, h.sub_name,
         d.detail_row, d.origin, d.roast_level, d.type, d.cost_text,
         trim(h.category, ws.chars) || trim(h.class, ws.chars) || trim(h.subclass, ws.chars) AS sku_index
  FROM hdr h LEFT JOIN det d ON h.subclass = d.detail_subclass CROSS JOIN ws
),
catalog_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_index ORDER BY header_row, detail_row NULLS FIRST) AS rn
    FROM catalog_rows WHERE sku_index IS NOT NULL
  ) WHERE rn = 1
),
catalog_priced AS (
  SELECT k.*,
         CASE WHEN regexp_full_match(trim(replace(cost_text, '$', ''), ws.chars),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(replace(cost_text, '$', ''), ws.chars) AS DOUBLE) END AS listed_cost,
         CASE WHEN contains(origin, ',') THEN 'Blend' WHEN origin IS NOT NULL THEN 'Single' END AS blend
  FROM catalog_kept k CROSS JOIN ws
),
catalog AS (
  SELECT sku_index, CAST(length(sku_index) AS INTEGER) AS sku_index_length,
         category, class, subclass, sub_name, origin,
         lower(roast_level) AS roast_level,
         CASE WHEN type = 'Evergreen' OR blend = 'Blend' THEN 'Evergreen' ELSE 'Seasonal' END AS type,
         blend,
         coalesce(listed_cost,
                  CASE WHEN origin IS NOT NULL THEN avg(listed_cost) OVER (PARTITION BY origin) END,
                  CASE origin WHEN 'Yemen' THEN 6.81::DOUBLE WHEN 'Zambia' THEN 2.58::DOUBLE
                              WHEN 'Guatemala, Brazil ' THEN 2.545::DOUBLE END) AS cost,
         coalesce(type = 'Geisha', false) AS geisha,
         coalesce(type = 'Microlot', false) AS microlot,
         header_row, detail_row, cost_text, listed_cost,
         CASE WHEN origin IS NOT NULL THEN avg(listed_cost) OVER (PARTITION BY origin) END AS origin_mean_cost,
         CASE origin WHEN 'Yemen' THEN 6.81::DOUBLE WHEN 'Zambia' THEN 2.58::DOUBLE
                     WHEN 'Guatemala, Brazil ' THEN 2.545::DOUBLE END AS fallback_cost
  FROM catalog_priced
),
long_keys AS (
  SELECT sku_index AS long_key, header_row AS long_row FROM catalog WHERE sku_index_length > 5
),
prefixed AS (
  SELECT o.row_ord, o.sku, o.item_name,
         coalesce((SELECT arg_max(long_key, long_row) FROM long_keys WHERE starts_with(o.sku, long_key)),
                  substr(o.sku, 1, 5)) AS sku_index
  FROM observed_skus o
),
resolved AS (
  SELECT p.row_ord, p.sku, p.item_name, p.sku_index,
         coalesce(c.sku_index_length, 5) AS sku_index_length,
         coalesce(c.origin IS NOT NULL, false) AS documented
  FROM prefixed p LEFT JOIN catalog c USING (sku_index)
),
family_first AS (
  SELECT sku_index, row_ord AS first_row_ord, coalesce(item_name, 'Unknown') AS item_name FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_index ORDER BY row_ord) AS rn
    FROM resolved WHERE NOT documented
  ) WHERE rn = 1
),
family_origin AS (
  SELECT f.*,
         CASE WHEN split_part(item_name, ' ', 1) IN ('Brazil', 'Burundi', 'Colombia', 'Congo', 'Ecuador',
                'Ethiopia', 'Guatemala', 'Haiti', 'Kenya', 'Madagascar', 'Mexico', 'Nepal', 'Nicaragua',
                'Panama', 'Rwanda', 'Tanzania', 'Thailand', 'Uganda') THEN split_part(item_name, ' ', 1)
              WHEN split_part(item_name, ' ', 1) = 'Costa' THEN 'Costa Rica'
              WHEN split_part(item_name, ' ', 1) = 'Mexican' THEN 'Mexico'
              WHEN split_part(item_name, ' ', 1) = 'Ethiopian' THEN 'Ethiopia'
              WHEN split_part(item_name, ' ', 1) = 'Nyampinga' THEN 'Rwanda'
              ELSE 'Unknown' END AS origin
  FROM family_first f
),
families AS (
  SELECT sku_index, first_row_ord, item_name, origin,
         CASE WHEN origin = 'Unknown' THEN 'Blend' ELSE 'Single' END AS blend
  FROM family_origin
),
dim_base AS (
  SELECT r.row_ord, r.sku, r.item_name, r.sku_index, r.sku_index_length, r.documented,
         c.sub_name,
         CASE WHEN r.documented THEN c.origin ELSE f.origin END AS origin,
         c.roast_level, c.type,
         CASE WHEN r.documented THEN c.blend ELSE f.blend END AS blend,
         c.cost, c.geisha, c.microlot,
         CASE WHEN r.documented THEN coalesce(r.item_name, 'Unknown') ELSE f.item_name END AS weight_name,
         replace(r.sku, '.', '') AS bare_sku
  FROM resolved r LEFT JOIN catalog c USING (sku_index) LEFT JOIN families f USING (sku_index)
),
dim_coded AS (
  SELECT *,
         CASE WHEN length(bare_sku) >= 4 THEN substr(bare_sku, length(bare_sku) - 3, 2)
              ELSE substr(bare_sku, 1, greatest(length(bare_sku) - 2, 0)) END AS size_code
  FROM dim_base
),
dim_weighed AS (
  SELECT *,
         CASE size_code
           WHEN '25' THEN CASE WHEN contains(weight_name, 'lb') THEN 2.5::DOUBLE ELSE 0.15625::DOUBLE END
           WHEN '01' THEN 0.15625::DOUBLE WHEN '05' THEN 5.0::DOUBLE WHEN '08' THEN 0.5::DOUBLE
           WHEN '10' THEN 0.625::DOUBLE WHEN '12' THEN 0.75::DOUBLE WHEN 'HB' THEN 0.75::DOUBLE
           WHEN 'WB' THEN 0.75::DOUBLE WHEN '50' THEN 0.3125::DOUBLE WHEN '70' THEN 0.4375::DOUBLE
         END AS base_lbs,
         length(sku_index) > 5 AND ends_with(sku_index, '4') AS multipack
  FROM dim_coded
),
dim AS (
  SELECT *, CASE WHEN multipack THEN base_lbs * 4 ELSE base_lbs END AS unit_lbs
  FROM dim_weighed
),
lines AS (
  SELECT line_id, created_at, sku, quantity, price, line_item_net_sales, source, unit_type, customer_id,
         CASE WHEN regexp_full_match(created_at,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?')
              THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_ts
  FROM transaction_lines
),
cleaned AS (
  SELECT * REPLACE (coalesce(price, CASE WHEN quantity <> 0 THEN line_item_net_sales / quantity END) AS price)
  FROM lines WHERE quantity IS DISTINCT FROM 0
),
dated AS (
  SELECT * FROM cleaned
  WHERE created_ts >= TIMESTAMP '2015-01-01 00:00:00' AND created_ts < TIMESTAMP '2017-09-01 00:00:00'
),
fact AS (
  SELECT t.line_id, t.created_ts AS created_at, t.sku, t.quantity, t.price, t.line_item_net_sales,
         t.source, t.unit_type, t.customer_id,
         d.sub_name, d.origin, d.roast_level, d.type, d.blend, d.cost, d.geisha, d.microlot, d.unit_lbs,
         d.unit_lbs * t.quantity AS lbs,
         t.price / d.unit_lbs AS unit_price,
         d.sku_index, d.documented,
         CASE WHEN t.source IN ('DTC', 'Retail') THEN 'b2c'
              WHEN t.source = 'Wholesale' AND t.unit_type IS DISTINCT FROM 'Internal' THEN 'b2b'
              WHEN t.source = 'Wholesale' AND t.unit_type = 'Internal' THEN 'retail' END AS channel
  FROM dated t JOIN dim d ON t.sku = d.sku
  WHERE d.unit_lbs IS NOT NULL
),
b2b_month_sums AS (
  SELECT last_day(CAST(created_at AS DATE)) AS month_end, sum(lbs) AS lbs
  FROM fact WHERE channel = 'b2b' GROUP BY 1
),
b2b_calendar AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                  INTERVAL 1 MONTH)) AS m
    FROM b2b_month_sums HAVING count(*) > 0
  )
),
monthly_b2b AS (
  SELECT c.month_end, coalesce(s.lbs, 0.0) AS lbs
  FROM b2b_calendar c LEFT JOIN b2b_month_sums s USING (month_end)
),
customer_rows AS (
  SELECT log_id, customer_id, created_at,
         CASE WHEN regexp_full_match(created_at,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?')
              THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_ts
  FROM customer_log
),
customers_in_window AS (
  SELECT * FROM customer_rows
  WHERE created_ts >= TIMESTAMP '2015-01-01 00:00:00' AND created_ts < TIMESTAMP '2017-09-01 00:00:00'
),
customer_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY log_id) AS rn FROM customers_in_window
  ) WHERE rn = 1
),
customer_month_counts AS (
  SELECT last_day(CAST(created_ts AS DATE)) AS month_end, count(customer_id) AS new_customers
  FROM customer_first GROUP BY 1
),
customer_calendar AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                  INTERVAL 1 MONTH)) AS m
    FROM customer_month_counts HAVING count(*) > 0
  )
),
new_customers AS (
  SELECT c.month_end, CAST(coalesce(n.new_customers, 0) AS BIGINT) AS new_customers,
         CAST(sum(coalesce(n.new_customers, 0)) OVER (ORDER BY c.month_end) AS BIGINT) AS customers
  FROM customer_calendar c LEFT JOIN customer_month_counts n USING (month_end)
),
series AS (
  SELECT b.month_end, b.lbs, n.customers,
         CAST(row_number() OVER (ORDER BY b.month_end) AS BIGINT) AS elapsed_month
  FROM monthly_b2b b LEFT JOIN new_customers n USING (month_end)
),
model_pairs AS (
  SELECT 'customers_on_month' AS model, CAST(elapsed_month AS DOUBLE) AS x, CAST(customers AS DOUBLE) AS y
  FROM series WHERE elapsed_month IS NOT NULL AND customers IS NOT NULL
  UNION ALL
  SELECT 'lbs_on_customers', CAST(customers AS DOUBLE), lbs
  FROM series WHERE customers IS NOT NULL AND lbs IS NOT NULL
),
model_means AS (
  SELECT model, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS x_const, min(y) = max(y) AS y_const
  FROM model_pairs GROUP BY model
),
model_coef AS (
  SELECT m.model, m.n, m.mx, m.my, m.x_const, m.y_const,
         CASE WHEN m.n < 2 THEN NULL WHEN m.x_const THEN 0.0
              ELSE sum((p.x - m.mx) * (p.y - m.my)) / sum((p.x - m.mx) * (p.x - m.mx)) END AS slope,
         sum((p.y - m.my) * (p.y - m.my)) AS ss_tot
  FROM model_means m JOIN model_pairs p USING (model)
  GROUP BY m.model, m.n, m.mx, m.my, m.x_const, m.y_const
),
model_residual_ss AS (
  SELECT c.model, c.n, c.slope, c.my - c.slope * c.mx AS intercept, c.y_const, c.ss_tot,
         sum(power(p.y - (c.my - c.slope * c.mx + c.slope * p.x), 2)) AS ss_res
  FROM model_coef c JOIN model_pairs p USING (model)
  GROUP BY c.model, c.n, c.slope, c.mx, c.my, c.y_const, c.ss_tot
),
model_fits AS (
  SELECT model, CAST(n AS BIGINT) AS n, slope, intercept,
         CASE WHEN n >= 2 THEN CASE WHEN y_const THEN 0.0 ELSE ss_res END / n END AS mse,
         CASE WHEN n >= 2 THEN CASE WHEN y_const THEN 1.0 ELSE 1 - ss_res / ss_tot END END AS r2
  FROM model_residual_ss
),
residuals AS (
  SELECT s.month_end, s.lbs, s.customers,
         f.intercept + f.slope * s.customers AS predicted_lbs,
         s.lbs - (f.intercept + f.slope * s.customers) AS residual
  FROM series s LEFT JOIN (SELECT * FROM model_fits WHERE model = 'lbs_on_customers') f ON true
)
