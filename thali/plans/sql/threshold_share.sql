-- Complete current orders above 614 as a share of all orders.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT count(*) FILTER (WHERE price > 614 AND order_id IS NOT NULL AND date_id IS NOT NULL AND location_id IS NOT NULL
                        AND restaurant_id IS NOT NULL AND food_id IS NOT NULL AND price IS NOT NULL AND rating IS NOT NULL
                        AND rating_count IS NOT NULL AND ingested_at IS NOT NULL)::BIGINT AS n_above,
       count(order_id)::BIGINT AS n_orders,
       100.0 * count(*) FILTER (WHERE price > 614 AND order_id IS NOT NULL AND date_id IS NOT NULL AND location_id IS NOT NULL
                        AND restaurant_id IS NOT NULL AND food_id IS NOT NULL AND price IS NOT NULL AND rating IS NOT NULL
                        AND rating_count IS NOT NULL AND ingested_at IS NOT NULL) / nullif(count(order_id), 0) AS pct_above
FROM cur
