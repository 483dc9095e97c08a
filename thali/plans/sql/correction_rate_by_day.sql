-- Orders per order day of their current version, those landed in more than one version, and the share.
WITH o AS (
  SELECT order_id, count(DISTINCT ingested_at) AS n_versions, arg_max_null(date_id, ingested_at) AS date_id
  FROM fact_orders GROUP BY 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date)
SELECT dd.order_date, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE n_versions > 1)::BIGINT AS n_corrected,
       CAST((2 * 10000 * count(*) FILTER (WHERE n_versions > 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_corrected
FROM o JOIN dd ON o.date_id = dd.date_id GROUP BY 1
