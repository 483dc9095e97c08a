-- Per menu category, the upper price fence and the orders above it.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
b AS (
  SELECT d.category, cur.price::DOUBLE AS p FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE d.category IS NOT NULL AND cur.price IS NOT NULL
),
q AS (
  SELECT category, count(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM b GROUP BY 1
)
SELECT q.category, any_value(n)::BIGINT AS n, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(round(q3 + 1.5 * (q3 - q1), 5)) AS upper_limit,
       count(*) FILTER (WHERE p > round(q3 + 1.5 * (q3 - q1), 5))::BIGINT AS n_outliers,
       100.0 * count(*) FILTER (WHERE p > round(q3 + 1.5 * (q3 - q1), 5)) / any_value(n) AS pct_outliers
FROM b JOIN q ON b.category = q.category GROUP BY 1
