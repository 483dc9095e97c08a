-- Null count per column of every star table.
SELECT 'fact_orders' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE "order_id" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'date_id' AS "column", count(*) FILTER (WHERE "date_id" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'location_id' AS "column", count(*) FILTER (WHERE "location_id" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'restaurant_id' AS "column", count(*) FILTER (WHERE "restaurant_id" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'food_id' AS "column", count(*) FILTER (WHERE "food_id" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'price' AS "column", count(*) FILTER (WHERE "price" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'rating' AS "column", count(*) FILTER (WHERE "rating" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'rating_count' AS "column", count(*) FILTER (WHERE "rating_count" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'ingested_at' AS "column", count(*) FILTER (WHERE "ingested_at" IS NULL)::BIGINT AS n_null FROM fact_orders
UNION ALL
SELECT 'dim_date' AS "table", 'date_id' AS "column", count(*) FILTER (WHERE "date_id" IS NULL)::BIGINT AS n_null FROM dim_date
UNION ALL
SELECT 'dim_date' AS "table", 'order_date' AS "column", count(*) FILTER (WHERE "order_date" IS NULL)::BIGINT AS n_null FROM dim_date
UNION ALL
SELECT 'dim_restaurants' AS "table", 'restaurant_id' AS "column", count(*) FILTER (WHERE "restaurant_id" IS NULL)::BIGINT AS n_null FROM dim_restaurants
UNION ALL
SELECT 'dim_restaurants' AS "table", 'restaurant_name' AS "column", count(*) FILTER (WHERE "restaurant_name" IS NULL)::BIGINT AS n_null FROM dim_restaurants
UNION ALL
SELECT 'dim_locations' AS "table", 'location_id' AS "column", count(*) FILTER (WHERE "location_id" IS NULL)::BIGINT AS n_null FROM dim_locations
UNION ALL
SELECT 'dim_locations' AS "table", 'state' AS "column", count(*) FILTER (WHERE "state" IS NULL)::BIGINT AS n_null FROM dim_locations
UNION ALL
SELECT 'dim_locations' AS "table", 'city' AS "column", count(*) FILTER (WHERE "city" IS NULL)::BIGINT AS n_null FROM dim_locations
UNION ALL
SELECT 'dim_locations' AS "table", 'location' AS "column", count(*) FILTER (WHERE "location" IS NULL)::BIGINT AS n_null FROM dim_locations
UNION ALL
SELECT 'dim_dish' AS "table", 'dish_id' AS "column", count(*) FILTER (WHERE "dish_id" IS NULL)::BIGINT AS n_null FROM dim_dish
UNION ALL
SELECT 'dim_dish' AS "table", 'category' AS "column", count(*) FILTER (WHERE "category" IS NULL)::BIGINT AS n_null FROM dim_dish
UNION ALL
SELECT 'dim_dish' AS "table", 'dish_name' AS "column", count(*) FILTER (WHERE "dish_name" IS NULL)::BIGINT AS n_null FROM dim_dish
