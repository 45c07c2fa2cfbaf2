, accounts AS (
  SELECT customer_id, coalesce(sum(lbs), 0.0) AS lbs, count(DISTINCT date_trunc('month', created_at)) AS active_months,
         min(created_at) AS first_sale, max(created_at) AS last_sale
  FROM fact WHERE channel = 'b2b' AND customer_id IS NOT NULL GROUP BY customer_id
),
total AS (SELECT sum(lbs) AS total FROM accounts)
SELECT customer_id, row_number() OVER by_lbs AS rank, lbs,
       CASE WHEN total > 0 THEN lbs / total END AS share,
       CASE WHEN total > 0 THEN sum(lbs) OVER by_lbs / total END AS running_share,
       active_months, first_sale, last_sale
FROM accounts, total
WINDOW by_lbs AS (ORDER BY lbs DESC, customer_id ROWS UNBOUNDED PRECEDING)
