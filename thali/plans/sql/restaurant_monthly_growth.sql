-- Monthly revenue per canonical restaurant name with growth inside it.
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
rl AS (
  SELECT r.restaurant_id, l.label AS restaurant_name
  FROM dim_restaurants r
  LEFT JOIN (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS label
             FROM dim_restaurants WHERE restaurant_name IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(r.restaurant_name)) = l.f
)
, m AS (
  SELECT rl.restaurant_name, dd.year, dd.month, count(*)::BIGINT AS total_orders, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue
  FROM cur JOIN rl ON cur.restaurant_id = rl.restaurant_id JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2, 3
), p AS (SELECT *, lag(total_revenue) OVER (PARTITION BY restaurant_name ORDER BY year, month) AS pre_month_revenue FROM m)
SELECT restaurant_name, year, month, total_orders, total_revenue, pre_month_revenue,
       CAST(sign(total_revenue - pre_month_revenue) * sign(pre_month_revenue) * ((2 * abs(CAST((total_revenue - pre_month_revenue) * 1000000 AS HUGEINT)) + abs(CAST(pre_month_revenue * 100 AS HUGEINT))) // (2 * nullif(abs(CAST(pre_month_revenue * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100 AS mom_percentage
FROM p
