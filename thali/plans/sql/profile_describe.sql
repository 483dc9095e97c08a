-- Count, mean, sample deviation, min, quartiles and max of every numeric column.
SELECT 'fact_orders' AS "table", 'order_id' AS "column", count("order_id")::BIGINT AS n, avg("order_id"::DOUBLE) AS mean, stddev_samp("order_id"::DOUBLE) AS std, min("order_id"::DOUBLE) AS min, quantile_cont("order_id"::DOUBLE, 0.25) AS p25, quantile_cont("order_id"::DOUBLE, 0.5) AS p50, quantile_cont("order_id"::DOUBLE, 0.75) AS p75, max("order_id"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'date_id' AS "column", count("date_id")::BIGINT AS n, avg("date_id"::DOUBLE) AS mean, stddev_samp("date_id"::DOUBLE) AS std, min("date_id"::DOUBLE) AS min, quantile_cont("date_id"::DOUBLE, 0.25) AS p25, quantile_cont("date_id"::DOUBLE, 0.5) AS p50, quantile_cont("date_id"::DOUBLE, 0.75) AS p75, max("date_id"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'location_id' AS "column", count("location_id")::BIGINT AS n, avg("location_id"::DOUBLE) AS mean, stddev_samp("location_id"::DOUBLE) AS std, min("location_id"::DOUBLE) AS min, quantile_cont("location_id"::DOUBLE, 0.25) AS p25, quantile_cont("location_id"::DOUBLE, 0.5) AS p50, quantile_cont("location_id"::DOUBLE, 0.75) AS p75, max("location_id"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'restaurant_id' AS "column", count("restaurant_id")::BIGINT AS n, avg("restaurant_id"::DOUBLE) AS mean, stddev_samp("restaurant_id"::DOUBLE) AS std, min("restaurant_id"::DOUBLE) AS min, quantile_cont("restaurant_id"::DOUBLE, 0.25) AS p25, quantile_cont("restaurant_id"::DOUBLE, 0.5) AS p50, quantile_cont("restaurant_id"::DOUBLE, 0.75) AS p75, max("restaurant_id"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'food_id' AS "column", count("food_id")::BIGINT AS n, avg("food_id"::DOUBLE) AS mean, stddev_samp("food_id"::DOUBLE) AS std, min("food_id"::DOUBLE) AS min, quantile_cont("food_id"::DOUBLE, 0.25) AS p25, quantile_cont("food_id"::DOUBLE, 0.5) AS p50, quantile_cont("food_id"::DOUBLE, 0.75) AS p75, max("food_id"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'price' AS "column", count("price")::BIGINT AS n, avg("price"::DOUBLE) AS mean, stddev_samp("price"::DOUBLE) AS std, min("price"::DOUBLE) AS min, quantile_cont("price"::DOUBLE, 0.25) AS p25, quantile_cont("price"::DOUBLE, 0.5) AS p50, quantile_cont("price"::DOUBLE, 0.75) AS p75, max("price"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'rating' AS "column", count("rating")::BIGINT AS n, avg("rating"::DOUBLE) AS mean, stddev_samp("rating"::DOUBLE) AS std, min("rating"::DOUBLE) AS min, quantile_cont("rating"::DOUBLE, 0.25) AS p25, quantile_cont("rating"::DOUBLE, 0.5) AS p50, quantile_cont("rating"::DOUBLE, 0.75) AS p75, max("rating"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS "table", 'rating_count' AS "column", count("rating_count")::BIGINT AS n, avg("rating_count"::DOUBLE) AS mean, stddev_samp("rating_count"::DOUBLE) AS std, min("rating_count"::DOUBLE) AS min, quantile_cont("rating_count"::DOUBLE, 0.25) AS p25, quantile_cont("rating_count"::DOUBLE, 0.5) AS p50, quantile_cont("rating_count"::DOUBLE, 0.75) AS p75, max("rating_count"::DOUBLE) AS max FROM fact_orders
UNION ALL
SELECT 'dim_date' AS "table", 'date_id' AS "column", count("date_id")::BIGINT AS n, avg("date_id"::DOUBLE) AS mean, stddev_samp("date_id"::DOUBLE) AS std, min("date_id"::DOUBLE) AS min, quantile_cont("date_id"::DOUBLE, 0.25) AS p25, quantile_cont("date_id"::DOUBLE, 0.5) AS p50, quantile_cont("date_id"::DOUBLE, 0.75) AS p75, max("date_id"::DOUBLE) AS max FROM dim_date
UNION ALL
SELECT 'dim_restaurants' AS "table", 'restaurant_id' AS "column", count("restaurant_id")::BIGINT AS n, avg("restaurant_id"::DOUBLE) AS mean, stddev_samp("restaurant_id"::DOUBLE) AS std, min("restaurant_id"::DOUBLE) AS min, quantile_cont("restaurant_id"::DOUBLE, 0.25) AS p25, quantile_cont("restaurant_id"::DOUBLE, 0.5) AS p50, quantile_cont("restaurant_id"::DOUBLE, 0.75) AS p75, max("restaurant_id"::DOUBLE) AS max FROM dim_restaurants
UNION ALL
SELECT 'dim_locations' AS "table", 'location_id' AS "column", count("location_id")::BIGINT AS n, avg("location_id"::DOUBLE) AS mean, stddev_samp("location_id"::DOUBLE) AS std, min("location_id"::DOUBLE) AS min, quantile_cont("location_id"::DOUBLE, 0.25) AS p25, quantile_cont("location_id"::DOUBLE, 0.5) AS p50, quantile_cont("location_id"::DOUBLE, 0.75) AS p75, max("location_id"::DOUBLE) AS max FROM dim_locations
UNION ALL
SELECT 'dim_dish' AS "table", 'dish_id' AS "column", count("dish_id")::BIGINT AS n, avg("dish_id"::DOUBLE) AS mean, stddev_samp("dish_id"::DOUBLE) AS std, min("dish_id"::DOUBLE) AS min, quantile_cont("dish_id"::DOUBLE, 0.25) AS p25, quantile_cont("dish_id"::DOUBLE, 0.5) AS p50, quantile_cont("dish_id"::DOUBLE, 0.75) AS p75, max("dish_id"::DOUBLE) AS max FROM dim_dish
