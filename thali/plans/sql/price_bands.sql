-- Orders, revenue and order share per price band.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
b AS (
  SELECT CASE WHEN price < 100 THEN 'Under 100' WHEN price < 250 THEN '100-249'
              WHEN price < 500 THEN '250-499' WHEN price < 1000 THEN '500-999' ELSE '1000+' END AS price_band,
         count(*) AS order_counts, CAST(sum(price) AS DECIMAL(28,2)) AS band_revenue
  FROM cur GROUP BY 1
)
SELECT price_band, order_counts::BIGINT AS order_counts, band_revenue,
       CAST((2 * 10000 * order_counts + sum(order_counts) OVER ()) // (2 * sum(order_counts) OVER ()) AS DOUBLE) / 100 AS pct_orders
FROM b ORDER BY band_revenue DESC
