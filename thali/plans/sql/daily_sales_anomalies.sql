-- Days whose orders or revenue lie beyond the quartile fences of the same weekday, overall and per city.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
cl AS (
  SELECT d.location_id, l.label AS city
  FROM dim_locations d
  JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.city)) = l.f
),
o AS (SELECT dd.order_date, cur.location_id, cur.price FROM cur JOIN dd ON cur.date_id = dd.date_id),
sold AS (
  SELECT 'all' AS level, NULL AS segment, order_date, price FROM o
  UNION ALL SELECT 'city', cl.city, o.order_date, o.price FROM o JOIN cl ON o.location_id = cl.location_id
),
daily AS (SELECT level, segment, order_date, count(*)::DOUBLE AS n, coalesce(sum(price), 0)::DOUBLE AS r FROM sold GROUP BY 1, 2, 3),
days AS (
  SELECT min(order_date) + k::INTEGER AS t FROM daily, unnest(range(0, 1 + (SELECT max(order_date) - min(order_date) FROM daily))) u(k) GROUP BY k
),
f AS (
  SELECT s.level, s.segment, d.t, coalesce(x.n, 0) AS n, coalesce(x.r, 0) AS r
  FROM (SELECT DISTINCT level, segment FROM daily) s CROSS JOIN days d
  LEFT JOIN daily x ON x.level = s.level AND x.segment IS NOT DISTINCT FROM s.segment AND x.order_date = d.t
),
v AS (SELECT level, segment, t, 'orders' AS measure, n AS value FROM f UNION ALL SELECT level, segment, t, 'revenue', r FROM f),
q AS (
  SELECT level, segment, measure, isodow(t) AS w, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1, 2, 3, 4
)
SELECT v.level, v.segment, v.t AS order_date, v.measure, v.value, q2 AS usual_value,
       round(q1 - 1.5 * (q3 - q1), 5) AS lower_limit, round(q3 + 1.5 * (q3 - q1), 5) AS upper_limit
FROM v JOIN q ON v.level = q.level AND v.segment IS NOT DISTINCT FROM q.segment AND v.measure = q.measure AND isodow(v.t) = q.w
WHERE v.value < round(q1 - 1.5 * (q3 - q1), 5) OR v.value > round(q3 + 1.5 * (q3 - q1), 5)
