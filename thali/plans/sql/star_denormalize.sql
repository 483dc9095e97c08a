-- One wide row per current order with all dimension attributes.
WITH cur AS (
  SELECT * FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
dd AS (
  SELECT date_id, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         year(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS year,
         month(CAST(strptime(order_date, '%Y-%m-%d') AS DATE))::INT AS month,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%b') AS month_name,
         strftime(CAST(strptime(order_date, '%Y-%m-%d') AS DATE), '%A') AS day_of_week,
         isodow(CAST(strptime(order_date, '%Y-%m-%d') AS DATE)) >= 6 AS is_weekend
  FROM dim_date
)
SELECT cur.order_id, cur.date_id, dd.order_date, dd.year, dd.month, dd.month_name, dd.day_of_week, dd.is_weekend,
       cur.location_id, l.state, l.city, l.location, cur.restaurant_id, r.restaurant_name, cur.food_id, d.category, d.dish_name,
       cur.price, cur.rating, cur.rating_count
FROM cur LEFT JOIN dd ON cur.date_id = dd.date_id
LEFT JOIN dim_locations l ON cur.location_id = l.location_id
LEFT JOIN dim_restaurants r ON cur.restaurant_id = r.restaurant_id
LEFT JOIN dim_dish d ON cur.food_id = d.dish_id
