-- Ordered pairs of menu categories that the same customers have ordered.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
has AS (
  SELECT DISTINCT c.customer_id, d.category
  FROM cur JOIN order_customers c ON cur.order_id = c.order_id JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE c.customer_id IS NOT NULL AND d.category IS NOT NULL
),
sizes AS (SELECT category, count(*) AS n FROM has GROUP BY 1),
pairs AS (
  SELECT a.category, b.category AS other_category, count(*) AS n_both
  FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.category <> b.category GROUP BY 1, 2
)
SELECT p.category, p.other_category, s.n AS n_customers, p.n_both, 100.0::DOUBLE * p.n_both / s.n AS both_pct,
       p.n_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM has) / (s.n::DOUBLE * o.n) AS lift
FROM pairs p JOIN sizes s ON p.category = s.category JOIN sizes o ON p.other_category = o.category
