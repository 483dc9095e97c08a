-- Per canonical restaurant name and weekday: orders, share of the restaurant's orders, share of all orders, and the gap.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
rl AS (
  SELECT d.restaurant_id, l.label AS restaurant_name
  FROM dim_restaurants d
  LEFT JOIN (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS label FROM dim_restaurants
             WHERE restaurant_name IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.restaurant_name)) = l.f
),
dd AS (SELECT date_id, strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%A') AS day_of_week FROM dim_date),
g AS (
  SELECT rl.restaurant_name, dd.day_of_week, count(*) AS order_counts
  FROM cur JOIN dd ON cur.date_id = dd.date_id JOIN rl ON cur.restaurant_id = rl.restaurant_id
  GROUP BY 1, 2
),
d AS (SELECT day_of_week, sum(order_counts) AS day_n, sum(sum(order_counts)) OVER () AS all_n FROM g GROUP BY 1),
s AS (
  SELECT g.restaurant_name, g.day_of_week, g.order_counts,
         CAST((2 * 10000 * g.order_counts + sum(g.order_counts) OVER (PARTITION BY g.restaurant_name)) // (2 * sum(g.order_counts) OVER (PARTITION BY g.restaurant_name)) AS DOUBLE) / 100 AS pct_of_restaurant,
         CAST((2 * 10000 * d.day_n + d.all_n) // (2 * d.all_n) AS DOUBLE) / 100 AS pct_overall,
         10000 * (g.order_counts * d.all_n - d.day_n * sum(g.order_counts) OVER (PARTITION BY g.restaurant_name)) AS gap,
         d.all_n * sum(g.order_counts) OVER (PARTITION BY g.restaurant_name) AS whole
  FROM g JOIN d ON g.day_of_week = d.day_of_week
)
SELECT restaurant_name, day_of_week, order_counts::BIGINT AS order_counts, pct_of_restaurant, pct_overall,
       CAST(sign(gap) * ((2 * abs(gap) + whole) // (2 * whole)) AS DOUBLE) / 100 AS lift_pct
FROM s
