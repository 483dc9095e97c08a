-- Additive daily sales by date, state, city and menu category; unknown keys keep their orders.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
cl AS (
  SELECT d.location_id, l.label AS city
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.city)) = l.f
),
sl AS (
  SELECT d.location_id, l.label AS state
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(state)) AS f, min(state) AS label FROM dim_locations WHERE state IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.state)) = l.f
)
SELECT dd.order_date, sl.state, cl.city, d.category, count(*) AS total_orders, count(cur.price) AS n_priced,
       CAST(coalesce(sum(cur.price), 0) AS DECIMAL(28,2)) AS total_revenue, count(cur.rating) AS n_rated,
       CAST(coalesce(sum(cur.rating), 0) AS DECIMAL(28,1)) AS rating_sum, min(cur.price) AS min_price, max(cur.price) AS max_price
FROM cur LEFT JOIN dd ON cur.date_id = dd.date_id LEFT JOIN cl ON cur.location_id = cl.location_id
LEFT JOIN sl ON cur.location_id = sl.location_id LEFT JOIN dim_dish d ON cur.food_id = d.dish_id
GROUP BY 1, 2, 3, 4
