-- Per menu category: distinct and repeat customers, and orders that were a customer's first.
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 AS is_first FROM bought),
per AS (
  SELECT d.category, r.customer_id, count(*) AS n, count(*) FILTER (r.is_first) AS f
  FROM ranked r JOIN dim_dish d ON r.food_id = d.dish_id WHERE d.category IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT category, CAST(sum(n) AS BIGINT) AS n, count(*) AS c, count(*) FILTER (n >= 2) AS rep, CAST(sum(f) AS BIGINT) AS f FROM per GROUP BY 1)
SELECT category, n AS total_orders, c AS n_customers, rep AS n_repeat_customers,
       CAST((2 * 10000 * rep + c) // (2 * c) AS DOUBLE) / 100 AS repeat_pct,
       f AS n_first_orders, CAST((2 * 10000 * f + n) // (2 * n) AS DOUBLE) / 100 AS first_order_pct
FROM g
