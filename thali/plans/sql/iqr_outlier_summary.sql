-- The upper interquartile fence and the orders above it.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
q AS (
  SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
         quantile_cont(price::DOUBLE, 0.75) AS q3
  FROM cur WHERE price IS NOT NULL
)
SELECT any_value(round(q3 + 1.5 * (q3 - q1), 5)) AS upper_limit,
       count(*) FILTER (WHERE price::DOUBLE > round(q3 + 1.5 * (q3 - q1), 5))::BIGINT AS n_outliers,
       100.0 * count(*) FILTER (WHERE price::DOUBLE > round(q3 + 1.5 * (q3 - q1), 5)) / nullif(count(*), 0) AS pct_outliers
FROM cur, q
