-- Headline figures over current orders.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT count(*)::BIGINT AS total_orders,
       round(sum(price), 0)::DOUBLE AS total_revenue,
       CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS average_order_value,
       CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) + count(rating)) // (2 * nullif(count(rating), 0))) AS DOUBLE) / 100 AS average_rating,
       min(price)::DOUBLE AS min_order_price,
       max(price)::DOUBLE AS max_order_price
FROM cur
