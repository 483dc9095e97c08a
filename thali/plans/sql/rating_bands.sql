-- Orders, mean price and order share per half-star rating band.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
b AS (
  SELECT CAST(floor(rating * 2) / 2 AS DOUBLE) AS rating_band, count(*) AS order_counts,
         CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_price_at_ratings
  FROM cur GROUP BY 1
)
SELECT rating_band, order_counts::BIGINT AS order_counts, avg_price_at_ratings,
       CAST((2 * 10000 * order_counts + sum(order_counts) OVER ()) // (2 * sum(order_counts) OVER ()) AS DOUBLE) / 100 AS order_pct
FROM b ORDER BY rating_band DESC
