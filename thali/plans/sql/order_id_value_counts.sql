-- Landed rows per order_id.
SELECT order_id, count(*)::BIGINT AS n FROM fact_orders GROUP BY 1
