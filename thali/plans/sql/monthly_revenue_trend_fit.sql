-- Linear trend of monthly revenue with a forecast for the next month.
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
  SELECT dd.year, dd.month, sum(price)::DOUBLE AS total_revenue, (12 * dd.year + dd.month)::DOUBLE AS x
  FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2
),
f AS (
  SELECT coalesce(CASE WHEN var_pop(x) > 0 THEN covar_pop(x, total_revenue) / var_pop(x) END, 0) AS b,
         avg(total_revenue) AS my, avg(x) AS mx, max(x) AS last_x FROM m
)
SELECT year, month, false AS is_forecast, total_revenue, (my - b * mx) + b * x AS fitted_revenue FROM m, f
UNION ALL
SELECT CAST((last_x + 1 - ((last_x::BIGINT) % 12 + 1)) / 12 AS INTEGER), CAST((last_x::BIGINT) % 12 + 1 AS INTEGER), true, NULL::DOUBLE,
       (my - b * mx) + b * (last_x + 1) FROM f WHERE last_x IS NOT NULL
