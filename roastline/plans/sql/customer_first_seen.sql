, counted AS (
  SELECT customer_id, count(*) AS repeats FROM customers_in_window WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT f.customer_id, f.log_id, f.created_ts, CAST(c.repeats AS BIGINT) AS repeats
FROM customer_first f JOIN counted c USING (customer_id)
