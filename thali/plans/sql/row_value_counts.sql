-- Frequency of each complete landed row.
SELECT *, count(*)::BIGINT AS n FROM fact_orders
WHERE order_id IS NOT NULL AND date_id IS NOT NULL AND location_id IS NOT NULL AND restaurant_id IS NOT NULL
  AND food_id IS NOT NULL AND price IS NOT NULL AND rating IS NOT NULL AND rating_count IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY ALL
