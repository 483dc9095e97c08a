-- Weekend against weekday orders, revenue, mean order value and share of orders.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date
  FROM dim_date
),
t AS (
  SELECT CASE WHEN isodow(dd.order_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
         count(*) AS total_orders, round(sum(price), 0)::DOUBLE AS total_revenue, CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS aov
  FROM cur JOIN dd ON cur.date_id = dd.date_id GROUP BY 1
)
SELECT day_type, total_orders::BIGINT AS total_orders, total_revenue, aov,
       (sum(total_orders) OVER ())::BIGINT AS overall_orders,
       CAST((2 * 10000 * total_orders + sum(total_orders) OVER ()) // (2 * sum(total_orders) OVER ()) AS DOUBLE) / 100 AS percentage_of_orders
FROM t
