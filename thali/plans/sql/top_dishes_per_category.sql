-- The three highest-revenue dish names per menu category.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT d.category, d.dish_name, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, count(*)::BIGINT AS total_orders
  FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE d.category IS NOT NULL AND d.dish_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST, dish_name))::INT AS dish_rank FROM g)
WHERE dish_rank <= 3
