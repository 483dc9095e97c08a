-- The highest-revenue canonical restaurant name in each canonical city, ties kept.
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
rl AS (
  SELECT r.restaurant_id, l.label AS restaurant_name
  FROM dim_restaurants r
  LEFT JOIN (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS label
             FROM dim_restaurants WHERE restaurant_name IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(r.restaurant_name)) = l.f
),
g AS (
  SELECT ll.city, rl.restaurant_name, sum(price) AS revenue, count(*)::BIGINT AS total_orders
  FROM cur JOIN ll ON cur.location_id = ll.location_id JOIN rl ON cur.restaurant_id = rl.restaurant_id
  GROUP BY 1, 2
)
SELECT city, restaurant_name, round(revenue, 0)::DOUBLE AS total_revenue, total_orders
FROM g QUALIFY revenue = max(revenue) OVER (PARTITION BY city)
ORDER BY total_revenue DESC, city, restaurant_name
