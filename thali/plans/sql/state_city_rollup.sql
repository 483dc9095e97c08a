-- Orders and revenue per canonical city within state, per state and overall.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
ll AS (
  SELECT d.location_id, c.label AS city, s.label AS state
  FROM dim_locations d
  LEFT JOIN (SELECT rtrim(lower(city)) AS f, min(city) AS label FROM dim_locations WHERE city IS NOT NULL GROUP BY 1) c
    ON rtrim(lower(d.city)) = c.f
  LEFT JOIN (SELECT rtrim(lower(state)) AS f, min(state) AS label FROM dim_locations WHERE state IS NOT NULL GROUP BY 1) s
    ON rtrim(lower(d.state)) = s.f
)
SELECT CASE GROUPING(ll.state, ll.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       ll.state, ll.city, count(*)::BIGINT AS total_orders, CAST(sum(price) AS DECIMAL(28,2)) AS total_revenue
FROM cur JOIN ll ON cur.location_id = ll.location_id
GROUP BY ROLLUP (ll.state, ll.city)
