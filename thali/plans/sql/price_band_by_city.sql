-- Orders, revenue and city share per price band and canonical city.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
ll AS (
  SELECT d.location_id, c.label AS city, s.label AS state
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) c
    ON rtrim(lower(d.city)) = c.f
  LEFT JOIN (SELECT rtrim(lower(state)) AS f, min(state) AS label FROM dim_locations WHERE state IS NOT NULL GROUP BY 1) s
    ON rtrim(lower(d.state)) = s.f
),
g AS (
  SELECT ll.city, CASE WHEN price < 100 THEN 'Under 100' WHEN price < 250 THEN '100-249' WHEN price < 500 THEN '250-499' WHEN price < 1000 THEN '500-999' ELSE '1000+' END AS price_band, count(*) AS order_counts, CAST(sum(price) AS DECIMAL(28,2)) AS band_revenue
  FROM cur JOIN ll ON cur.location_id = ll.location_id GROUP BY 1, 2
)
SELECT city, price_band, order_counts::BIGINT AS order_counts, band_revenue,
       CAST((2 * 10000 * (order_counts) + (sum(order_counts) OVER (PARTITION BY city))) // (2 * nullif(sum(order_counts) OVER (PARTITION BY city), 0)) AS DOUBLE) / 100 AS pct_orders
FROM g
