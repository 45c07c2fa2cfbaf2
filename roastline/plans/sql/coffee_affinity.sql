, bought AS (
  SELECT DISTINCT customer_id, sku_index AS family FROM fact
  WHERE channel = 'b2c' AND customer_id IS NOT NULL AND quantity > 0
),
buyers AS (SELECT family, count(*) AS n FROM bought GROUP BY family),
both_bought AS (
  SELECT a.family AS family_a, b.family AS family_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.family < b.family GROUP BY ALL
)
SELECT family_a, family_b, customers_both, a.n AS customers_a, b.n AS customers_b,
       customers_both * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM both_bought JOIN buyers a ON a.family = family_a JOIN buyers b ON b.family = family_b
