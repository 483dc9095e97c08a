-- Customers scored by last order, number of orders and revenue: one plus the fifths of all customers with a lower value.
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
c AS (
  SELECT customer_id, max(order_date) AS d, count(*) AS n, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS r FROM bought GROUP BY 1
),
s AS (
  SELECT *, count(*) OVER () AS m, rank() OVER (ORDER BY d) - 1 AS ld, rank() OVER (ORDER BY n) - 1 AS ln, rank() OVER (ORDER BY r) - 1 AS lr FROM c
),
t AS (
  SELECT customer_id, d AS last_order_date, ((SELECT max(d) FROM c) - d)::INTEGER AS days_since_last, n AS total_orders, r AS total_revenue,
         (1 + 5 * ld // m)::INTEGER AS recency_score, (1 + 5 * ln // m)::INTEGER AS frequency_score, (1 + 5 * lr // m)::INTEGER AS value_score
  FROM s
)
SELECT *, recency_score <= 2 AND frequency_score >= 4 AND value_score >= 4 AS win_back FROM t
