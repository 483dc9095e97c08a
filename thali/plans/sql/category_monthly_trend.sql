-- Monthly orders, revenue and share of the month's revenue per menu category.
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
m AS (
  SELECT d.category, dd.year, dd.month, count(*)::BIGINT AS total_orders, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue
  FROM cur JOIN dim_dish d ON cur.food_id = d.dish_id JOIN dd ON cur.date_id = dd.date_id
  WHERE d.category IS NOT NULL GROUP BY 1, 2, 3
)
SELECT category, year, month, total_orders, total_revenue,
       CAST(total_revenue AS DOUBLE) * 100 / nullif(CAST(sum(total_revenue) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS revenue_share
FROM m
