-- Customers by the month of their first order: how many order in each month since, and what they spend.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
bought AS (
  SELECT cur.order_id, c.customer_id, cur.food_id, cur.price, dd.order_date
  FROM cur JOIN order_customers c ON cur.order_id = c.order_id JOIN dd ON cur.date_id = dd.date_id
  WHERE c.customer_id IS NOT NULL
),
dated AS (SELECT *, date_trunc('month', order_date) AS m, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort FROM bought),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM dated GROUP BY 1),
grid AS (SELECT cohort, size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(m) FROM dated)))) AS k FROM sizes),
seen AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(DISTINCT customer_id) AS active, count(*) AS n, sum(price) AS r FROM dated GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.k AS INTEGER) AS months_since, g.size AS cohort_size,
       coalesce(s.active, 0) AS active_customers,
       CAST((2 * 10000 * coalesce(s.active, 0) + g.size) // (2 * g.size) AS DOUBLE) / 100 AS retention_pct,
       coalesce(s.n, 0) AS total_orders, CAST(coalesce(s.r, 0) AS DECIMAL(28,2)) AS total_revenue
FROM grid g LEFT JOIN seen s ON g.cohort = s.cohort AND g.k = s.k
