-- Pearson correlation of price and rating.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(price::DOUBLE) > 0 AND stddev_samp(rating::DOUBLE) > 0
            THEN covar_samp(price::DOUBLE, rating::DOUBLE) / (stddev_samp(price::DOUBLE) * stddev_samp(rating::DOUBLE)) END AS r
FROM cur WHERE price IS NOT NULL AND rating IS NOT NULL
