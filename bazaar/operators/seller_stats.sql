-- Per seller: distinct orders, revenue, units, average order value and per-status line counts.
SELECT s.id AS shopkeeper_id,
       CAST((SELECT COUNT(DISTINCT so.order_id) FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS total_orders,
       CAST(COALESCE((SELECT SUM(so.subtotal) FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE((SELECT SUM(so.quantity) FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id), 0) AS BIGINT) AS items_sold,
       CAST(COALESCE((SELECT CASE WHEN COUNT(DISTINCT so.order_id) = 0 THEN 0
                                  ELSE ROUND(SUM(so.subtotal) * 1000000 / COUNT(DISTINCT so.order_id)) / 1000000 END
                      FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id), 0) AS DECIMAL(20,6)) AS avg_order_value,
       CAST((SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN so.status = 'pending' THEN 1 ELSE 0 END) END FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS pending_orders,
       CAST((SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN so.status = 'processing' THEN 1 ELSE 0 END) END FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS processing_orders,
       CAST((SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN so.status = 'shipped' THEN 1 ELSE 0 END) END FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS shipped_orders,
       CAST((SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN so.status = 'delivered' THEN 1 ELSE 0 END) END FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS delivered_orders,
       CAST((SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN so.status = 'cancelled' THEN 1 ELSE 0 END) END FROM shopkeeper_orders so WHERE so.shopkeeper_id = s.id) AS BIGINT) AS cancelled_orders
FROM shopkeepers s
