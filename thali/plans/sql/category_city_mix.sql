-- Share of each canonical city's orders per menu category.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
ll AS (
  SELECT d.location_id, c.label AS city, s.label AS state
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) c
    ON rtrim(lower(d.city)) = c.f
  LEFT JOIN (SELECT rtrim(lower(state)) AS f, min(state) AS label FROM dim_locations WHERE state IS NOT NULL GROUP BY 1) s
    ON rtrim(lower(d.state)) = s.f
),
g AS (
  SELECT ll.city, d.category, count(*) AS n_orders, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
  FROM cur JOIN ll ON cur.location_id = ll.location_id JOIN dim_dish d ON cur.food_id = d.dish_id GROUP BY 1, 2
)
SELECT city, category, n_orders::BIGINT AS n_orders, revenue,
       CAST(n_orders AS DOUBLE) * 100 / CAST(sum(n_orders) OVER (PARTITION BY city) AS DOUBLE) AS order_share
FROM g
