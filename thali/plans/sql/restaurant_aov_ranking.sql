-- Restaurant names with at least 500 orders, ranked by mean order value.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT r.restaurant_name, count(*)::BIGINT AS order_count, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue,
         sum(price)::DOUBLE / count(price)::DOUBLE AS avg_order
  FROM cur JOIN dim_restaurants r ON cur.restaurant_id = r.restaurant_id
  WHERE r.restaurant_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 500 AND count(price) > 0
)
SELECT *, rank() OVER (ORDER BY avg_order DESC)::INT AS aov_rank FROM g ORDER BY aov_rank, restaurant_name
