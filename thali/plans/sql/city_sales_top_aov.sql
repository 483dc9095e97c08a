-- The ten cities (exact names) with the highest mean order value.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT l.city, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, count(*)::BIGINT AS total_orders, sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS avg_order_value
FROM cur JOIN dim_locations l ON cur.location_id = l.location_id GROUP BY 1 ORDER BY avg_order_value DESC NULLS LAST, city LIMIT 10
