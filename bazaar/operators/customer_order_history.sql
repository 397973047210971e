-- Every order with its line count and the buyer's number of orders.
SELECT h.order_id, h.customer_id, h.total_amount, h.status, h.payment_status, h.shipping_address, h.created_at,
       CAST((SELECT COUNT(*) FROM order_items i WHERE i.order_id = h.order_id) AS BIGINT) AS items_count,
       CAST((SELECT COUNT(*) FROM order_headers g WHERE g.customer_id = h.customer_id) AS BIGINT) AS total_orders
FROM order_headers h
ORDER BY h.customer_id, h.created_at DESC NULLS LAST, h.order_id
