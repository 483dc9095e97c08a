-- Current orders priced at least 10.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)
SELECT * FROM cur WHERE price >= 10
