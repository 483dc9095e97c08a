-- Every customer's longest run of weeks with an order in each, the latest of equally long ones.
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
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS w FROM bought),
runs AS (
  SELECT customer_id, min(w) AS a, max(w) AS z, count(*) AS n
  FROM (SELECT *, w - 7 * (row_number() OVER (PARTITION BY customer_id ORDER BY w))::INTEGER AS run FROM weeks) GROUP BY customer_id, run
)
SELECT customer_id, CAST(sum(n) OVER (PARTITION BY customer_id) AS BIGINT) AS active_weeks, n AS streak_weeks, a AS first_week, z AS last_week,
       z = (SELECT max(w) FROM weeks) AS is_running
FROM runs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, z DESC) = 1
