-- Canonical restaurant names rated 4.5 or better on average with fewer than 500 orders.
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
)
SELECT rl.restaurant_name, count(*)::BIGINT AS total_orders,
       CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_order_value,
       CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * nullif(count(rating), 0))) AS DOUBLE) / 100 AS avg_rating
FROM cur JOIN rl ON cur.restaurant_id = rl.restaurant_id
GROUP BY rl.restaurant_name
HAVING sum(rating) >= 4.5 * count(rating) AND count(rating) > 0 AND count(*) < 500
ORDER BY avg_rating DESC, restaurant_name
