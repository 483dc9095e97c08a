-- Per dish and month with rated orders: mean rating, the previous calendar month's mean, and the exact change.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, year(CAST(strptime(order_date, '%Y-%m-%d') AS DATE)) * 12
                  + month(CAST(strptime(order_date, '%Y-%m-%d') AS DATE)) - 1 AS mi
  FROM dim_date
),
m AS (
  SELECT cur.food_id AS dish_id, dd.mi, sum(rating) AS s, count(rating) AS n
  FROM cur JOIN dd ON cur.date_id = dd.date_id
  WHERE cur.food_id IS NOT NULL
  GROUP BY 1, 2
  HAVING count(rating) > 0
),
t AS (
  SELECT m.dish_id, m.mi, m.s, m.n, p.s AS ps, p.n AS pn,
         m.s * p.n - p.s * m.n AS dnum, m.n * p.n AS dden
  FROM m LEFT JOIN m p ON p.dish_id = m.dish_id AND p.mi = m.mi - 1
)
SELECT t.dish_id, d.dish_name, d.category,
       CAST(t.mi // 12 AS INTEGER) AS year, CAST(t.mi % 12 + 1 AS INTEGER) AS month,
       t.n::BIGINT AS rated_orders,
       CAST(sign(t.s) * ((2 * abs(CAST(t.s * 100 AS HUGEINT)) + t.n) // (2 * t.n)) AS DOUBLE) / 100 AS avg_rating,
       CAST(sign(t.ps) * ((2 * abs(CAST(t.ps * 100 AS HUGEINT)) + t.pn) // (2 * t.pn)) AS DOUBLE) / 100 AS prev_avg_rating,
       CAST(sign(t.dnum) * ((2 * abs(CAST(t.dnum * 100 AS HUGEINT)) + t.dden) // (2 * t.dden)) AS DOUBLE) / 100 AS rating_change
FROM t JOIN dim_dish d ON t.dish_id = d.dish_id
