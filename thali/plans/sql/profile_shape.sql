-- Row and column count of every star table.
SELECT 'fact_orders' AS "table", count(*)::BIGINT AS n_rows, 9::BIGINT AS n_cols FROM fact_orders
UNION ALL
SELECT 'dim_date' AS "table", count(*)::BIGINT AS n_rows, 2::BIGINT AS n_cols FROM dim_date
UNION ALL
SELECT 'dim_restaurants' AS "table", count(*)::BIGINT AS n_rows, 2::BIGINT AS n_cols FROM dim_restaurants
UNION ALL
SELECT 'dim_locations' AS "table", count(*)::BIGINT AS n_rows, 4::BIGINT AS n_cols FROM dim_locations
UNION ALL
SELECT 'dim_dish' AS "table", count(*)::BIGINT AS n_rows, 3::BIGINT AS n_cols FROM dim_dish
