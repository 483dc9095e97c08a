-- Weekday and weekend order counts and the weekday share, halves to even.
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
c AS (
  SELECT count(*) FILTER (WHERE NOT dd.is_weekend) AS wd, count(*) FILTER (WHERE dd.is_weekend) AS we
  FROM cur JOIN dd ON cur.date_id = dd.date_id
)
SELECT wd::BIGINT AS weekday_orders, we::BIGINT AS weekend_orders,
       CAST(CASE WHEN wd + we = 0 THEN NULL
            WHEN 2 * ((100 * wd) % (wd + we)) > wd + we THEN (100 * wd) // (wd + we) + 1
            WHEN 2 * ((100 * wd) % (wd + we)) = wd + we THEN (100 * wd) // (wd + we) + ((100 * wd) // (wd + we)) % 2
            ELSE (100 * wd) // (wd + we) END AS INTEGER) AS pct_weekday
FROM c
