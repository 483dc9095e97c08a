-- Null and orphan foreign keys of current orders.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT 'date_id' AS key_column, count(*) FILTER (WHERE cur.date_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE cur.date_id IS NOT NULL AND d.date_id IS NULL)::BIGINT AS n_orphan, count(DISTINCT CASE WHEN cur.date_id IS NOT NULL AND d.date_id IS NULL THEN cur.date_id END)::BIGINT AS n_distinct_orphan, count(*)::BIGINT AS n_orders FROM cur LEFT JOIN (SELECT DISTINCT date_id FROM dim_date) d ON cur.date_id = d.date_id
UNION ALL
SELECT 'location_id' AS key_column, count(*) FILTER (WHERE cur.location_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE cur.location_id IS NOT NULL AND d.location_id IS NULL)::BIGINT AS n_orphan, count(DISTINCT CASE WHEN cur.location_id IS NOT NULL AND d.location_id IS NULL THEN cur.location_id END)::BIGINT AS n_distinct_orphan, count(*)::BIGINT AS n_orders FROM cur LEFT JOIN (SELECT DISTINCT location_id FROM dim_locations) d ON cur.location_id = d.location_id
UNION ALL
SELECT 'restaurant_id' AS key_column, count(*) FILTER (WHERE cur.restaurant_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE cur.restaurant_id IS NOT NULL AND d.restaurant_id IS NULL)::BIGINT AS n_orphan, count(DISTINCT CASE WHEN cur.restaurant_id IS NOT NULL AND d.restaurant_id IS NULL THEN cur.restaurant_id END)::BIGINT AS n_distinct_orphan, count(*)::BIGINT AS n_orders FROM cur LEFT JOIN (SELECT DISTINCT restaurant_id FROM dim_restaurants) d ON cur.restaurant_id = d.restaurant_id
UNION ALL
SELECT 'food_id' AS key_column, count(*) FILTER (WHERE cur.food_id IS NULL)::BIGINT AS n_null, count(*) FILTER (WHERE cur.food_id IS NOT NULL AND d.dish_id IS NULL)::BIGINT AS n_orphan, count(DISTINCT CASE WHEN cur.food_id IS NOT NULL AND d.dish_id IS NULL THEN cur.food_id END)::BIGINT AS n_distinct_orphan, count(*)::BIGINT AS n_orders FROM cur LEFT JOIN (SELECT DISTINCT dish_id FROM dim_dish) d ON cur.food_id = d.dish_id
