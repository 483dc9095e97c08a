-- Least-squares line of rating on price.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
b AS (SELECT price::DOUBLE AS x, rating::DOUBLE AS y FROM cur WHERE price IS NOT NULL AND rating IS NOT NULL)
SELECT count(*)::BIGINT AS n,
       CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END AS intercept,
       CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN power(covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)), 2) END AS r2
FROM b
