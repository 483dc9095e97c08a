-- Top ten restaurant names, spelled exactly as stored, by revenue.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT r.restaurant_name, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS avg_order, count(*)::BIGINT AS order_count
FROM cur JOIN dim_restaurants r ON cur.restaurant_id = r.restaurant_id
WHERE r.restaurant_name IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, restaurant_name LIMIT 10
