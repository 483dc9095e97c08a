-- One scorecard row per canonical restaurant name.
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
  SELECT rl.restaurant_name, count(*)::BIGINT AS total_orders, sum(price) AS revenue,
         CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_order_value, CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * nullif(count(rating), 0))) AS DOUBLE) / 100 AS avg_rating, round(sum(price), 0)::DOUBLE AS rev0
  FROM cur JOIN rl ON cur.restaurant_id = rl.restaurant_id GROUP BY 1
),
m AS (SELECT quantile_cont(rev0, 0.5) AS mr, quantile_cont(total_orders::DOUBLE, 0.5) AS mo FROM g),
t AS (SELECT sum(revenue) AS allrev FROM g)
SELECT restaurant_name, total_orders, round(revenue, 2)::DOUBLE AS total_revenue, avg_order_value, avg_rating,
       CAST(sign(revenue) * sign(allrev) * ((2 * abs(CAST(revenue * 1000000 AS HUGEINT)) + abs(CAST(allrev * 100 AS HUGEINT)))
            // (2 * nullif(abs(CAST(allrev * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100 AS revenue_share,
       (rank() OVER (ORDER BY revenue DESC NULLS LAST))::INT AS revenue_rank,
       CASE WHEN rev0 >= mr AND total_orders >= mo THEN 'Star'
            WHEN rev0 < mr AND total_orders >= mo THEN 'Volume Leader'
            WHEN rev0 >= mr AND total_orders < mo THEN 'Premium'
            ELSE 'Laggard' END AS quadrant
FROM g, m, t
