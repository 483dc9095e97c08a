-- Weekday against weekend orders and revenue per canonical city.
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
  SELECT ll.city, count(*) FILTER (WHERE NOT dd.is_weekend) AS weekday_orders, count(*) FILTER (WHERE dd.is_weekend) AS weekend_orders,
         coalesce(sum(price) FILTER (WHERE NOT dd.is_weekend), 0) AS weekday_revenue,
         coalesce(sum(price) FILTER (WHERE dd.is_weekend), 0) AS weekend_revenue
  FROM cur JOIN ll ON cur.location_id = ll.location_id JOIN dd ON cur.date_id = dd.date_id GROUP BY 1
)
SELECT city, weekday_orders::BIGINT AS weekday_orders, weekend_orders::BIGINT AS weekend_orders,
       CAST(weekday_revenue AS DECIMAL(28,2)) AS weekday_revenue, CAST(weekend_revenue AS DECIMAL(28,2)) AS weekend_revenue,
       CAST(weekend_orders AS DOUBLE) * 100 / nullif(CAST(weekday_orders + weekend_orders AS DOUBLE), 0) AS weekend_order_pct
FROM g
