-- First five landed rows by order_id then ingested_at.
SELECT * FROM fact_orders ORDER BY order_id, ingested_at LIMIT 5
