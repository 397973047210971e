-- Orders awaiting the seller's next step, from the header status.
SELECT g.shopkeeper_id, g.order_id, h.status AS overall_status,
       CASE h.status WHEN 'pending' THEN 'processing' WHEN 'processing' THEN 'shipped' END AS next_status
FROM (SELECT DISTINCT shopkeeper_id, order_id FROM shopkeeper_orders) g
JOIN order_headers h ON h.order_id = g.order_id
JOIN customers c ON c.id = h.customer_id
WHERE h.status IN ('pending', 'processing')
