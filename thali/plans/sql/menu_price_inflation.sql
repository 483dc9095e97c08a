-- Month by month: price change of the dishes ordered in both months, and change in average order value; 100 is unchanged.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
sold AS (
  SELECT d.dish_id, d.category, date_trunc('month', dd.order_date) AS m, cur.price
  FROM cur JOIN dd ON cur.date_id = dd.date_id JOIN dim_dish d ON cur.food_id = d.dish_id WHERE cur.price IS NOT NULL
),
seg AS (
  SELECT 'all' AS level, NULL AS segment, * FROM sold UNION ALL SELECT 'category', category, * FROM sold WHERE category IS NOT NULL
),
dish AS (SELECT level, segment, dish_id, m, count(*) AS n, sum(price) AS r FROM seg GROUP BY 1, 2, 3, 4),
same AS (
  SELECT b.level, b.segment, b.m, count(*) AS k, sum(a.r)::DOUBLE AS was, sum(a.n * b.r::DOUBLE / b.n) AS would_be
  FROM dish a JOIN dish b ON a.level = b.level AND a.dish_id = b.dish_id AND b.m = a.m + INTERVAL 1 MONTH
  GROUP BY 1, 2, 3
),
tot AS (SELECT level, segment, m, avg(price::DOUBLE) AS v FROM seg GROUP BY 1, 2, 3)
SELECT b.level, b.segment, year(b.m)::INTEGER AS year, month(b.m)::INTEGER AS month, coalesce(s.k, 0) AS n_same_dishes,
       100 * s.would_be / nullif(s.was, 0) AS price_index, 100 * b.v / nullif(a.v, 0) AS aov_index
FROM tot a JOIN tot b ON a.level = b.level AND a.segment IS NOT DISTINCT FROM b.segment AND b.m = a.m + INTERVAL 1 MONTH
LEFT JOIN same s ON b.level = s.level AND b.segment IS NOT DISTINCT FROM s.segment AND b.m = s.m
