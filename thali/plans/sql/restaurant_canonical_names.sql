-- Every restaurant id with the canonical label of its name group.
WITH g AS (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS canonical_name, count(*) AS group_size
           FROM dim_restaurants GROUP BY 1)
SELECT r.restaurant_id, r.restaurant_name, g.canonical_name, g.group_size::BIGINT AS group_size
FROM dim_restaurants r JOIN g ON rtrim(lower(r.restaurant_name)) IS NOT DISTINCT FROM g.f
