-- Current orders priced above the upper interquartile fence.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
q AS (
  SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
         quantile_cont(price::DOUBLE, 0.75) AS q3
  FROM cur WHERE price IS NOT NULL
)
SELECT cur.* FROM cur, q WHERE price::DOUBLE > round(q3 + 1.5 * (q3 - q1), 5)
