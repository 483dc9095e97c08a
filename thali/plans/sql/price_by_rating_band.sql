-- Box-plot statistics of price per whole-star rating band.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
b AS (
  SELECT CAST(round_even(CAST(rating AS DOUBLE), 0) AS INTEGER) AS rating_band, price::DOUBLE AS p
  FROM cur WHERE rating IS NOT NULL AND price IS NOT NULL
),
q AS (
  SELECT rating_band, count(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
  FROM b GROUP BY 1
)
SELECT q.rating_band, any_value(n)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(p) FILTER (WHERE p >= round(q1 - 1.5 * (q3 - q1), 5)) AS whisker_low,
       max(p) FILTER (WHERE p <= round(q3 + 1.5 * (q3 - q1), 5)) AS whisker_high,
       count(*) FILTER (WHERE p < round(q1 - 1.5 * (q3 - q1), 5) OR p > round(q3 + 1.5 * (q3 - q1), 5))::BIGINT AS n_fliers
FROM b JOIN q ON b.rating_band = q.rating_band GROUP BY 1
