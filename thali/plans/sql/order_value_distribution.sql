-- Mean, maximum and box-plot statistics of order price.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
q AS (
  SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
         quantile_cont(price::DOUBLE, 0.75) AS q3
  FROM cur WHERE price IS NOT NULL
),
f AS (SELECT *, round(q1 - 1.5 * (q3 - q1), 5) AS lf, round(q3 + 1.5 * (q3 - q1), 5) AS uf FROM q)
SELECT sum(price)::DOUBLE / nullif(count(price), 0)::DOUBLE AS mean, max(price)::DOUBLE AS max, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(price::DOUBLE) FILTER (WHERE price::DOUBLE >= lf) AS whisker_low,
       max(price::DOUBLE) FILTER (WHERE price::DOUBLE <= uf) AS whisker_high,
       count(*) FILTER (WHERE price::DOUBLE < lf OR price::DOUBLE > uf)::BIGINT AS n_fliers
FROM cur, f
