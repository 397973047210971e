-- Every order line with product details, seller shop and person, and the order's time.
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.subtotal,
       p.pname, p.description, p.category, p.image, s.shop_name, s.full_name AS shopkeeper_name,
       h.created_at, strftime(h.created_at, '%Y-%m-%d %H:%M:%S') AS created_at_formatted
FROM order_items i
LEFT JOIN products p ON p.p_id = i.product_id
LEFT JOIN shopkeepers s ON s.id = p.shopkeeper_id
LEFT JOIN order_headers h ON h.order_id = i.order_id
ORDER BY h.created_at DESC NULLS LAST, i.order_item_id
