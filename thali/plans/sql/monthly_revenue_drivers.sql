-- Each month's revenue change split into the effects of month length, order volume and order value.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
cl AS (
  SELECT d.location_id, l.label AS city
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.city)) = l.f
),
o AS (
  SELECT date_trunc('month', dd.order_date) AS m, cl.city, d.category, cur.price
  FROM cur JOIN dd ON cur.date_id = dd.date_id LEFT JOIN cl ON cur.location_id = cl.location_id LEFT JOIN dim_dish d ON cur.food_id = d.dish_id
),
seg AS (
  SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS segment, m, price FROM o
  UNION ALL SELECT 'city', city, m, price FROM o WHERE city IS NOT NULL
  UNION ALL SELECT 'category', category, m, price FROM o WHERE category IS NOT NULL
),
g AS (SELECT level, segment, m, count(*) AS n, CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS r FROM seg GROUP BY 1, 2, 3),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM o) + INTERVAL 1 MONTH, (SELECT max(m) FROM o), INTERVAL 1 MONTH)) AS m),
t AS (
  SELECT s.level, s.segment, months.m, coalesce(a.n, 0) AS n, coalesce(a.r, 0) AS r, coalesce(b.n, 0) AS n0, coalesce(b.r, 0) AS r0,
         day(last_day(months.m)) AS d, day(last_day(months.m - INTERVAL 1 MONTH)) AS d0
  FROM (SELECT DISTINCT level, segment FROM g) s CROSS JOIN months
  LEFT JOIN g a ON a.level = s.level AND a.segment IS NOT DISTINCT FROM s.segment AND a.m = months.m
  LEFT JOIN g b ON b.level = s.level AND b.segment IS NOT DISTINCT FROM s.segment AND b.m = months.m - INTERVAL 1 MONTH
  WHERE a.n IS NOT NULL OR b.n IS NOT NULL
),
e AS (
  SELECT *, r0 * (d - d0) AS cal, r0 * (n * d0 - d * n0) AS vol, r * n0 - n * r0 AS val FROM t
)
SELECT level, segment, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(CAST(r - r0 AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS revenue_change,
       CASE WHEN n0 = 0 THEN 0.0 ELSE CAST(sign(cal) * ((2 * abs(cal) + d0) // (2 * d0)) AS DOUBLE) / 100 END AS calendar_effect,
       CASE WHEN n0 = 0 THEN CAST(r AS DOUBLE) / 100 ELSE CAST(sign(vol) * ((2 * abs(vol) + n0 * d0) // (2 * n0 * d0)) AS DOUBLE) / 100 END AS volume_effect,
       CASE WHEN n0 = 0 THEN 0.0 ELSE CAST(sign(val) * ((2 * abs(val) + n0) // (2 * n0)) AS DOUBLE) / 100 END AS value_effect
FROM e
