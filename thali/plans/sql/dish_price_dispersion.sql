-- Spread of order prices per exact dish name.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT d.dish_name, count(*)::BIGINT AS n, min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
       sum(price)::DOUBLE / count(*) AS mean_price, stddev_samp(price::DOUBLE) AS std_price,
       max(price)::DOUBLE / min(price)::DOUBLE AS spread_ratio
FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
WHERE d.dish_name IS NOT NULL AND cur.price IS NOT NULL GROUP BY 1
