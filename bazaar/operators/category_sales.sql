-- Revenue by category: distinct orders, units and revenue over lines whose product and header exist.
SELECT p.category,
       CAST(COUNT(DISTINCT oi.order_id) AS BIGINT) AS orders_count,
       CAST(SUM(oi.quantity) AS BIGINT) AS items_sold,
       CAST(SUM(oi.subtotal) AS DECIMAL(20,2)) AS total_revenue
FROM order_items oi
JOIN products p ON p.p_id = oi.product_id
WHERE EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = oi.order_id)
GROUP BY p.category
ORDER BY total_revenue DESC, p.category
