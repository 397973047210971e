-- Seller lines whose status differs from their header's.
SELECT o.id, o.order_id, o.shopkeeper_id, o.status AS line_status, h.status AS header_status
FROM shopkeeper_orders o JOIN order_headers h ON h.order_id = o.order_id
WHERE o.status IS DISTINCT FROM h.status
