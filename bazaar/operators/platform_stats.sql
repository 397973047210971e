-- Headline numbers; revenue counts orders whose status is known and not cancelled.
SELECT CAST((SELECT COUNT(*) FROM shopkeepers) AS BIGINT) AS total_shopkeepers,
       CAST((SELECT COUNT(*) FROM shopkeepers WHERE status = 'pending') AS BIGINT) AS pending_shopkeepers,
       CAST((SELECT COUNT(*) FROM shopkeepers WHERE status = 'approved') AS BIGINT) AS approved_shopkeepers,
       CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS total_customers,
       CAST((SELECT COUNT(*) FROM products) AS BIGINT) AS total_products,
       CAST((SELECT COUNT(*) FROM order_headers) AS BIGINT) AS total_orders,
       CAST(COALESCE((SELECT SUM(total_amount) FROM order_headers WHERE status <> 'cancelled'), 0) AS DECIMAL(20,2)) AS total_revenue
