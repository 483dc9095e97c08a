-- Restaurant ids with orders priced under 10.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT restaurant_id, count(*) FILTER (WHERE price < 10) AS n_low, count(*) AS n_orders, min(price) AS min_price_seen
  FROM cur GROUP BY 1
)
SELECT g.restaurant_id, r.restaurant_name, n_low::BIGINT AS n_low, n_orders::BIGINT AS n_orders, min_price_seen
FROM g LEFT JOIN dim_restaurants r ON g.restaurant_id = r.restaurant_id WHERE n_low > 0
