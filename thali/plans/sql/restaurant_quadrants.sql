-- Canonical restaurant names classified against the median revenue and order count.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
rl AS (
  SELECT r.restaurant_id, l.label AS restaurant_name
  FROM dim_restaurants r
  LEFT JOIN (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS label
             FROM dim_restaurants WHERE restaurant_name IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(r.restaurant_name)) = l.f
),
g AS (
  SELECT rl.restaurant_name, round(sum(price), 0)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
         CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_order_value
  FROM cur JOIN rl ON cur.restaurant_id = rl.restaurant_id
  GROUP BY rl.restaurant_name
),
m AS (SELECT quantile_cont(total_revenue, 0.5) AS mr, quantile_cont(CAST(total_orders AS DOUBLE), 0.5) AS mo FROM g)
SELECT restaurant_name, total_revenue, total_orders, avg_order_value,
       CASE WHEN total_revenue >= mr AND total_orders >= mo THEN 'Star'
            WHEN total_revenue < mr AND total_orders >= mo THEN 'Volume Leader'
            WHEN total_revenue >= mr AND total_orders < mo THEN 'Premium'
            ELSE 'Laggard' END AS quadrant
FROM g, m ORDER BY total_revenue DESC
