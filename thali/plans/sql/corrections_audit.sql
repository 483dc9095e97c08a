-- First and final versions of corrected orders.
WITH v AS (SELECT DISTINCT order_id, ingested_at, rating, rating_count FROM fact_orders)
SELECT order_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, count(*)::BIGINT AS n_versions,
       arg_min_null(rating, ingested_at) AS first_rating, arg_max_null(rating, ingested_at) AS last_rating,
       arg_min_null(rating_count, ingested_at) AS first_rating_count, arg_max_null(rating_count, ingested_at) AS last_rating_count
FROM v GROUP BY 1 HAVING count(*) > 1
