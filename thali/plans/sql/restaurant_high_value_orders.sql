-- Per canonical restaurant name, orders above the overall upper price fence.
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
q AS (
  SELECT round(quantile_cont(price::DOUBLE, 0.75) + 1.5 * (quantile_cont(price::DOUBLE, 0.75) - quantile_cont(price::DOUBLE, 0.25)), 5) AS fence
  FROM cur WHERE price IS NOT NULL
),
g AS (
  SELECT rl.restaurant_name, count(*) AS total_orders, count(*) FILTER (WHERE price::DOUBLE > fence) AS n_high,
         coalesce(sum(price) FILTER (WHERE price::DOUBLE > fence), 0) AS high_revenue
  FROM cur JOIN rl ON cur.restaurant_id = rl.restaurant_id, q GROUP BY 1
)
SELECT restaurant_name, total_orders::BIGINT AS total_orders, n_high::BIGINT AS n_high,
       CAST(n_high AS DOUBLE) * 100 / nullif(CAST(total_orders AS DOUBLE), 0) AS pct_high,
       CAST(high_revenue AS DECIMAL(28,2)) AS high_revenue
FROM g
