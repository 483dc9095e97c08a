-- Monthly orders and revenue per canonical city with growth inside the city.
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
ll AS (
  SELECT d.location_id, c.label AS city, s.label AS state
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) c
    ON rtrim(lower(d.city)) = c.f
  LEFT JOIN (SELECT rtrim(lower(state)) AS f, min(state) AS label FROM dim_locations WHERE state IS NOT NULL GROUP BY 1) s
    ON rtrim(lower(d.state)) = s.f
)
, m AS (
  SELECT ll.city, dd.year, dd.month, count(*)::BIGINT AS total_orders, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue
  FROM cur JOIN ll ON cur.location_id = ll.location_id JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2, 3
), p AS (SELECT *, lag(total_revenue) OVER (PARTITION BY city ORDER BY year, month) AS pre_month_revenue FROM m)
SELECT city, year, month, total_orders, total_revenue, pre_month_revenue,
       CAST(sign(total_revenue - pre_month_revenue) * sign(pre_month_revenue) * ((2 * abs(CAST((total_revenue - pre_month_revenue) * 1000000 AS HUGEINT)) + abs(CAST(pre_month_revenue * 100 AS HUGEINT))) // (2 * nullif(abs(CAST(pre_month_revenue * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100 AS mom_percentage
FROM p
