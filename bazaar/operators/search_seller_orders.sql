-- Seller orders whose id, buyer name or email holds 'mar', literally and ignoring case.
SELECT g.shopkeeper_id, g.order_id
FROM (SELECT DISTINCT shopkeeper_id, order_id FROM shopkeeper_orders) g
JOIN order_headers h ON h.order_id = g.order_id
JOIN customers c ON c.id = h.customer_id
WHERE strpos(lower(g.order_id), 'mar') > 0 OR COALESCE(strpos(lower(c.full_name), 'mar') > 0, FALSE)
   OR COALESCE(strpos(lower(c.email), 'mar') > 0, FALSE)
