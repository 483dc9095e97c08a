-- Orders, mean price and city share per half-star rating band and canonical city.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
ll AS (
  SELECT d.location_id, c.label AS city
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) c
    ON rtrim(lower(d.city)) = c.f
),
g AS (
  SELECT ll.city, CAST(floor(rating * 2) / 2 AS DOUBLE) AS rating_band, count(*) AS order_counts,
         CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_price
  FROM cur JOIN ll ON cur.location_id = ll.location_id GROUP BY 1, 2
)
SELECT city, rating_band, order_counts::BIGINT AS order_counts, avg_price,
       CAST((2 * 10000 * (order_counts) + (sum(order_counts) OVER (PARTITION BY city))) // (2 * nullif(sum(order_counts) OVER (PARTITION BY city), 0)) AS DOUBLE) / 100 AS pct_orders
FROM g
