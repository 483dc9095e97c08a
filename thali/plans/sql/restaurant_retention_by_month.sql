-- Restaurants with orders per month, those also with orders the next month, and the share.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS d FROM dim_date
),
a AS (
  SELECT DISTINCT cur.restaurant_id, year(dd.d) * 12 + month(dd.d) - 1 AS mi
  FROM cur JOIN dd ON cur.date_id = dd.date_id
  WHERE cur.restaurant_id IS NOT NULL
),
m AS (
  SELECT a.mi, count(*) AS active_restaurants,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.restaurant_id = a.restaurant_id AND b.mi = a.mi + 1)) AS kept
  FROM a GROUP BY 1
)
SELECT CAST(m.mi // 12 AS INTEGER) AS year, CAST(m.mi % 12 + 1 AS INTEGER) AS month,
       m.active_restaurants::BIGINT AS active_restaurants,
       CASE WHEN n.mi IS NOT NULL THEN m.kept::BIGINT END AS retained_next_month,
       CASE WHEN n.mi IS NOT NULL THEN CAST((2 * 10000 * m.kept + m.active_restaurants) // (2 * m.active_restaurants) AS DOUBLE) / 100 END AS retention_pct
FROM m LEFT JOIN m n ON n.mi = m.mi + 1
