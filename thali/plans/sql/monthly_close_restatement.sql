-- Each month's figures as known three days after it ended, beside today's.
WITH dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
closes AS (SELECT DISTINCT date_trunc('month', order_date) AS m, date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS at FROM dd),
final AS (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
closed AS (
  SELECT c.m AS closing, f.* FROM closes c JOIN fact_orders f ON f.ingested_at < c.at
  QUALIFY row_number() OVER (PARTITION BY c.m, f.order_id ORDER BY f.ingested_at DESC) = 1
),
a AS (
  SELECT closing AS m, count(*) AS n, coalesce(sum(price), 0) AS r, avg(rating) AS s
  FROM closed JOIN dd ON closed.date_id = dd.date_id WHERE date_trunc('month', dd.order_date) = closing GROUP BY 1
),
b AS (
  SELECT date_trunc('month', dd.order_date) AS m, count(*) AS n, coalesce(sum(price), 0) AS r, avg(rating) AS s
  FROM final JOIN dd ON final.date_id = dd.date_id GROUP BY 1
),
t AS (
  SELECT coalesce(a.m, b.m) AS m, coalesce(a.n, 0) AS n0, coalesce(b.n, 0) AS n1, a.s AS s0, b.s AS s1,
         CAST(coalesce(a.r, 0) * 100 AS HUGEINT) AS r0, CAST(coalesce(b.r, 0) * 100 AS HUGEINT) AS r1
  FROM a FULL JOIN b ON a.m = b.m
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, n0 AS orders_at_close, n1 AS orders_final,
       CAST(CAST(r0 AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS revenue_at_close, CAST(CAST(r1 AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS revenue_final,
       s0 AS rating_at_close, s1 AS rating_final,
       CASE WHEN r0 > 0 THEN CAST(sign((100 * (r1 - r0))) * ((2 * 100 * abs((100 * (r1 - r0))) + r0) // (2 * r0)) AS DOUBLE) / 100 END AS revenue_change_pct
FROM t
