-- Orders by whole days from the start of the order day to first arrival.
WITH dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         year(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS year,
         month(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS month,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%b') AS month_name,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%A') AS day_of_week,
         isodow(CAST(strptime(order_date, '%Y-%m-%d') AS DATE)) >= 6 AS is_weekend
  FROM dim_date
),
o AS (
  SELECT order_id, min(ingested_at) AS first_arrival, count(DISTINCT ingested_at) AS n_versions, count(*) AS n_rows,
         arg_max_null(date_id, ingested_at) AS date_id
  FROM fact_orders GROUP BY 1
)
SELECT CAST(floor((epoch_us(first_arrival) - CAST(epoch(CAST(dd.order_date AS TIMESTAMP)) AS BIGINT) * 1000000) / 86400000000.0) AS INTEGER) AS lag_days,
       count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE n_versions > 1)::BIGINT AS n_corrected, sum(n_rows)::BIGINT AS n_rows
FROM o JOIN dd ON o.date_id = dd.date_id GROUP BY 1
