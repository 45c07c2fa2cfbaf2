, logged AS (SELECT customer_id, min(created_ts) AS first_logged FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY customer_id),
buys AS (
  SELECT customer_id, count(*) AS purchases, min(created_at) AS first_purchase, max(created_at) AS last_purchase
  FROM fact WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
),
totals AS (SELECT customer_id, coalesce(sum(lbs), 0.0) AS lbs FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
mains AS (
  SELECT customer_id, channel FROM fact WHERE customer_id IS NOT NULL AND quantity > 0 AND channel IS NOT NULL
  GROUP BY customer_id, channel
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT customer_id, l.customer_id IS NOT NULL AS in_log, first_logged, coalesce(purchases, 0) AS purchases,
       first_purchase, last_purchase, channel AS main_channel, coalesce(lbs, 0.0) AS lbs,
       CAST(first_logged AS DATE) > CAST(first_purchase AS DATE) AS logged_late
FROM (SELECT customer_id FROM logged UNION SELECT customer_id FROM totals)
LEFT JOIN logged l USING (customer_id) LEFT JOIN buys USING (customer_id)
LEFT JOIN totals USING (customer_id) LEFT JOIN mains USING (customer_id)
