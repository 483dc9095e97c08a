-- How landed rows reduce to current orders.
WITH v AS (SELECT order_id, ingested_at, count(*) AS copies FROM fact_orders GROUP BY 1, 2),
o AS (SELECT order_id, sum(copies) AS rows, count(*) AS n_versions FROM v GROUP BY 1)
SELECT sum(rows)::BIGINT AS n_rows, (sum(rows) - sum(n_versions))::BIGINT AS n_exact_repeats, count(*)::BIGINT AS n_orders,
       count(*) FILTER (WHERE n_versions > 1)::BIGINT AS n_corrected_orders, (sum(n_versions) - count(*))::BIGINT AS n_superseded_rows
FROM o
