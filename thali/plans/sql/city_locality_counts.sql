-- Distinct localities and location ids per exact city name.
SELECT city, count(DISTINCT location)::BIGINT AS n_localities, count(*)::BIGINT AS n_location_ids
FROM dim_locations GROUP BY 1
