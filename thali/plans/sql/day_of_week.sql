-- Orders, revenue and mean order value per weekday.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date
  FROM dim_date
)
SELECT strftime(dd.order_date, '%A') AS day_of_week, isodow(dd.order_date) >= 6 AS is_weekend,
       count(*)::BIGINT AS total_orders, round(sum(price), 0)::DOUBLE AS total_revenue, CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS aov
FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2
