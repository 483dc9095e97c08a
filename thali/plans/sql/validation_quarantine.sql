-- Failing current orders with the first failed check.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT * FROM (SELECT order_id, ingested_at,
  CASE WHEN date_id IS NULL OR location_id IS NULL OR restaurant_id IS NULL OR food_id IS NULL THEN 'missing_key'
       WHEN date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) THEN 'orphan_date'
       WHEN location_id NOT IN (SELECT location_id FROM dim_locations WHERE location_id IS NOT NULL) THEN 'orphan_location'
       WHEN restaurant_id NOT IN (SELECT restaurant_id FROM dim_restaurants WHERE restaurant_id IS NOT NULL) THEN 'orphan_restaurant'
       WHEN food_id NOT IN (SELECT dish_id FROM dim_dish WHERE dish_id IS NOT NULL) THEN 'orphan_dish'
       WHEN price IS NULL THEN 'missing_price'
       WHEN price <= 0 OR price > 8000 THEN 'bad_price'
       WHEN rating IS NOT NULL AND (rating < 1.0 OR rating > 5.0) THEN 'bad_rating' END AS reason
FROM cur) WHERE reason IS NOT NULL
