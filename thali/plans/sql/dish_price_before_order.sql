-- Every priced order with the price of the same dish in the order before it.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM dim_date),
p AS (
  SELECT cur.order_id, cur.food_id AS dish_id, dd.order_date, cur.price,
         lag(cur.price) OVER (PARTITION BY cur.food_id ORDER BY dd.order_date, cur.order_id) AS earlier_price
  FROM cur JOIN dd ON cur.date_id = dd.date_id WHERE cur.price IS NOT NULL AND cur.food_id IS NOT NULL
)
SELECT *, CAST(price - earlier_price AS DECIMAL(18,2)) AS price_change FROM p
