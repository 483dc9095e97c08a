-- Rows minus distinct rows per star table.
SELECT 'fact_orders' AS "table", ((SELECT count(*) FROM fact_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_orders)))::BIGINT AS n_duplicates
UNION ALL
SELECT 'dim_date' AS "table", ((SELECT count(*) FROM dim_date) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_date)))::BIGINT AS n_duplicates
UNION ALL
SELECT 'dim_restaurants' AS "table", ((SELECT count(*) FROM dim_restaurants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_restaurants)))::BIGINT AS n_duplicates
UNION ALL
SELECT 'dim_locations' AS "table", ((SELECT count(*) FROM dim_locations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_locations)))::BIGINT AS n_duplicates
UNION ALL
SELECT 'dim_dish' AS "table", ((SELECT count(*) FROM dim_dish) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_dish)))::BIGINT AS n_duplicates
