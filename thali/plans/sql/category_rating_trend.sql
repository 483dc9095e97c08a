-- Monthly mean rating per menu category over its rated orders, with the exact change from the month before.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
g AS (
  SELECT d.category, year(dd.order_date) * 12 + month(dd.order_date) - 1 AS mi, count(*) AS n, CAST(sum(cur.rating) * 10 AS HUGEINT) AS s
  FROM cur JOIN dd ON cur.date_id = dd.date_id JOIN dim_dish d ON cur.food_id = d.dish_id
  WHERE cur.rating IS NOT NULL AND d.category IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT g.*, g.s * p.n - p.s * g.n AS num, CAST(g.n AS HUGEINT) * p.n * 10 AS den
  FROM g LEFT JOIN g p ON g.category = p.category AND g.mi = p.mi + 1
)
SELECT category, CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month, n AS rated_orders,
       CAST(s AS DOUBLE) / 10 / n AS avg_rating,
       CAST(sign(num) * ((2 * 10000 * abs(num) + den) // (2 * den)) AS DOUBLE) / 10000 AS rating_change
FROM t
