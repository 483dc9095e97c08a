-- Monthly orders, revenue and mean order value with growth over the previous month present.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date
  FROM dim_date
),
m AS (
  SELECT year(dd.order_date)::INT AS year, month(dd.order_date)::INT AS month, strftime(dd.order_date, '%b') AS month_name,
         count(*)::BIGINT AS total_orders, CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS aov, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue
  FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1, 2, 3
),
p AS (SELECT *, lag(total_revenue) OVER (ORDER BY year, month) AS pre_month_revenue FROM m)
SELECT year, month, month_name, total_orders, aov, total_revenue, pre_month_revenue,
       CAST(sign(total_revenue - pre_month_revenue) * sign(pre_month_revenue)
            * ((2 * abs(CAST((total_revenue - pre_month_revenue) * 1000000 AS HUGEINT)) + abs(CAST(pre_month_revenue * 100 AS HUGEINT)))
               // (2 * nullif(abs(CAST(pre_month_revenue * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100 AS mom_percentage
FROM p ORDER BY year, month
