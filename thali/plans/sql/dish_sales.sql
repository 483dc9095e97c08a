-- Revenue, mean price and orders per exact dish name.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT d.dish_name, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS avg_orders, count(*)::BIGINT AS total_orders
FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
WHERE d.dish_name IS NOT NULL GROUP BY 1
