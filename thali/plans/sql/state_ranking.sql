-- All canonical states numbered by revenue.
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
),
s AS (
  SELECT ll.state, count(*)::BIGINT AS total_orders, round(sum(price), 0)::DOUBLE AS total_revenue, CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * nullif(count(price), 0))) AS DOUBLE) / 100 AS aov_state_wise
  FROM cur JOIN ll ON cur.location_id = ll.location_id GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, state))::INT AS revenue_rnk
FROM s ORDER BY revenue_rnk
