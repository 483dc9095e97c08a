-- Exact interpolated quartiles of price.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT count(price)::BIGINT AS n, quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
       quantile_cont(price::DOUBLE, 0.75) AS q3,
       quantile_cont(price::DOUBLE, 0.75) - quantile_cont(price::DOUBLE, 0.25) AS iqr
FROM cur
