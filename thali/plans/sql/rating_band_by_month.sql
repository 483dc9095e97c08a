-- Half-star rating bands per month: orders, mean price and month share.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         year(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS year,
         month(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS month,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%b') AS month_name,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%A') AS day_of_week,
         isodow(CAST(strptime(order_date, '%Y-%m-%d') AS DATE)) >= 6 AS is_weekend
  FROM dim_date
),
g AS (
  SELECT dd.year, dd.month, CAST(floor(rating * 2) / 2 AS DOUBLE) AS rating_band, count(*) AS order_counts, CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS avg_price
  FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2, 3
)
SELECT year, month, rating_band, order_counts::BIGINT AS order_counts, avg_price,
       CAST((2 * 10000 * (order_counts) + (sum(order_counts) OVER (PARTITION BY year, month))) // (2 * nullif(sum(order_counts) OVER (PARTITION BY year, month), 0)) AS DOUBLE) / 100 AS order_pct
FROM g
