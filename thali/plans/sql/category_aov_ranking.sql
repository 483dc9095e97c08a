-- Menu categories with at least 500 orders, ranked by mean order value from both ends.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT d.category, count(*)::BIGINT AS total_orders, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue,
         sum(price)::DOUBLE / count(price)::DOUBLE AS avg_order_value
  FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE d.category IS NOT NULL GROUP BY 1 HAVING count(*) >= 500 AND count(price) > 0
)
SELECT *, rank() OVER (ORDER BY avg_order_value DESC)::INT AS highest_rank,
       rank() OVER (ORDER BY avg_order_value)::INT AS lowest_rank
FROM g ORDER BY highest_rank, category
