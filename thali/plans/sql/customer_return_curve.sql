-- Share of new customers who ordered again, by days since their first order; the others wait until the last day known.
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
numbered AS (SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k FROM bought),
waits AS (
  SELECT customer_id, bool_or(k = 2) AS back,
         coalesce(min(order_date) FILTER (k = 2), (SELECT max(order_date) FROM bought)) - min(order_date) AS days
  FROM numbered GROUP BY 1
),
grid AS (SELECT unnest(range(0, 1 + (SELECT max(days) FROM waits))) AS d),
counts AS (
  SELECT d, (SELECT count(*) FROM waits WHERE days >= d) AS n, (SELECT count(*) FROM waits WHERE days = d AND back) AS r FROM grid
)
SELECT d::INTEGER AS days_since_first, n AS n_waiting, r AS n_returned,
       100 * (1 - product(1 - r::DOUBLE / n) OVER (ORDER BY d)) AS returned_pct
FROM counts
