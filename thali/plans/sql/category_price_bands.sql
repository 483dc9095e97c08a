-- Orders, revenue and category share per menu category and price band.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT d.category, CASE WHEN price < 100 THEN 'Under 100' WHEN price < 250 THEN '100-249' WHEN price < 500 THEN '250-499' WHEN price < 1000 THEN '500-999' ELSE '1000+' END AS price_band,
         count(*) AS order_counts, CAST(sum(price) AS DECIMAL(28,2)) AS band_revenue
  FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE d.category IS NOT NULL
  GROUP BY 1, 2
)
SELECT category, price_band, order_counts::BIGINT AS order_counts, band_revenue,
       CAST((2 * 10000 * (order_counts) + (sum(order_counts) OVER (PARTITION BY category))) // (2 * nullif(sum(order_counts) OVER (PARTITION BY category), 0)) AS DOUBLE) / 100 AS pct_orders
FROM g
