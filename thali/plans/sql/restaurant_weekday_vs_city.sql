-- Weekday order shares of each restaurant whose outlets stand in one city, against all orders delivered there.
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
rl AS (
  SELECT d.restaurant_id, l.label AS restaurant_name
  FROM dim_restaurants d
  LEFT JOIN (SELECT rtrim(lower(restaurant_name)) AS f, min(restaurant_name) AS label FROM dim_restaurants WHERE restaurant_name IS NOT NULL GROUP BY 1) l
    ON rtrim(lower(d.restaurant_name)) = l.f
),
homes AS (
  SELECT rl.restaurant_name, min(cl.city) AS city
  FROM restaurant_outlets o JOIN rl ON o.restaurant_id = rl.restaurant_id JOIN cl ON o.location_id = cl.location_id
  GROUP BY 1 HAVING count(DISTINCT cl.city) = 1
),
own AS (
  SELECT rl.restaurant_name, dayname(dd.order_date) AS dow, count(*) AS n
  FROM cur JOIN dd ON cur.date_id = dd.date_id JOIN rl ON cur.restaurant_id = rl.restaurant_id GROUP BY 1, 2
),
loc AS (
  SELECT cl.city, dayname(dd.order_date) AS dow, count(*) AS n
  FROM cur JOIN dd ON cur.date_id = dd.date_id JOIN cl ON cur.location_id = cl.location_id GROUP BY 1, 2
),
totals AS (SELECT restaurant_name, CAST(sum(n) AS HUGEINT) AS t FROM own GROUP BY 1),
ctotals AS (SELECT city, CAST(sum(n) AS HUGEINT) AS t FROM loc GROUP BY 1),
days AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS dow),
x AS (
  SELECT h.restaurant_name, h.city, days.dow, coalesce(own.n, 0) AS n, t.t, CASE WHEN c.t IS NOT NULL THEN coalesce(loc.n, 0) END AS cn, c.t AS ct
  FROM homes h JOIN totals t ON h.restaurant_name IS NOT DISTINCT FROM t.restaurant_name CROSS JOIN days
  LEFT JOIN own ON own.restaurant_name IS NOT DISTINCT FROM h.restaurant_name AND own.dow = days.dow
  LEFT JOIN ctotals c ON c.city = h.city LEFT JOIN loc ON loc.city = h.city AND loc.dow = days.dow
)
SELECT restaurant_name, city, dow AS day_of_week, n AS n_orders,
       CAST((2 * 10000 * n + t) // (2 * t) AS DOUBLE) / 100 AS order_share,
       CAST((2 * 10000 * cn + ct) // (2 * ct) AS DOUBLE) / 100 AS city_share,
       CAST(sign((100 * (n * ct - cn * t))) * ((2 * 100 * abs((100 * (n * ct - cn * t))) + (t * ct)) // (2 * (t * ct))) AS DOUBLE) / 100 AS gap
FROM x
