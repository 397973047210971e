-- Every seller line with product, shop, buyer and the order's statuses.
SELECT o.id, o.order_id, o.product_id, o.shopkeeper_id, o.quantity, o.subtotal, o.status, p.pname,
       s.shop_name AS shopkeeper_name, c.full_name AS customer_name,
       h.status AS order_overall_status, h.payment_status AS order_payment_status
FROM shopkeeper_orders o
LEFT JOIN products p ON p.p_id = o.product_id
LEFT JOIN shopkeepers s ON s.id = o.shopkeeper_id
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN order_headers h ON h.order_id = o.order_id
ORDER BY o.created_at DESC, o.id
