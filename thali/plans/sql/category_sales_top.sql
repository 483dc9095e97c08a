-- The ten menu categories with the highest revenue.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT d.category, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS avg_order_value, count(*)::BIGINT AS total_orders
FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
WHERE d.category IS NOT NULL GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, category LIMIT 10
