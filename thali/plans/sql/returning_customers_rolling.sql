-- Customers of each city active in the last 28 days, and those of them also active in the 28 days before.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
bought AS (
  SELECT cur.order_id, c.customer_id, cur.food_id, cur.location_id, cur.price, dd.order_date
  FROM cur JOIN order_customers c ON cur.order_id = c.order_id JOIN dd ON cur.date_id = dd.date_id
  WHERE c.customer_id IS NOT NULL
),
cl AS (
  SELECT d.location_id, l.label AS city
  FROM dim_locations d
  JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.city)) = l.f
),
seen AS (SELECT DISTINCT cl.city, b.customer_id, b.order_date FROM bought b JOIN cl ON b.location_id = cl.location_id),
span AS (SELECT min(order_date) AS a, max(order_date) AS z FROM seen),
days AS (SELECT a, a + k::INTEGER AS t FROM span, unnest(range(0, (SELECT z - a + 1 FROM span))) u(k)),
per AS (
  SELECT s.city, d.t, s.customer_id, bool_or(s.order_date > d.t - 28) AS recent, bool_or(s.order_date <= d.t - 28) AS earlier
  FROM days d JOIN seen s ON s.order_date BETWEEN d.t - 55 AND d.t GROUP BY 1, 2, 3
),
n AS (
  SELECT city, t, count(*) FILTER (recent) AS recent, count(*) FILTER (recent AND earlier) AS again, count(*) FILTER (earlier) AS earlier
  FROM per GROUP BY 1, 2
),
grid AS (SELECT c.city, d.t, d.t - d.a + 1 AS k FROM days d, (SELECT DISTINCT city FROM seen) c)
SELECT g.city, g.t AS order_date, coalesce(n.recent, 0) AS active_customers,
       CASE WHEN g.k >= 56 THEN coalesce(n.again, 0) END AS returning_customers,
       CASE WHEN g.k >= 56 AND n.earlier > 0 THEN 100.0::DOUBLE * n.again / n.earlier END AS return_pct
FROM grid g LEFT JOIN n ON g.city = n.city AND g.t = n.t WHERE g.k >= 28
