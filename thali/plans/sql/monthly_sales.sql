-- Revenue, mean order value and orders per calendar month.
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
)
SELECT dd.year, dd.month, dd.month_name, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue, sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS avg_order_value, count(*)::BIGINT AS total_orders
FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2, 3 ORDER BY 1, 2
