-- Every cart row with buyer contact and product details.
SELECT c.cart_id, c.customer_id, c.product_id, c.quantity, cu.full_name AS customer_name, cu.email AS customer_email,
       p.pname, p.price, p.discount, p.image, p.category, strftime(c.added_at, '%Y-%m-%d %H:%M:%S') AS added_at_formatted
FROM cart c LEFT JOIN customers cu ON cu.id = c.customer_id LEFT JOIN products p ON p.p_id = c.product_id
ORDER BY c.added_at DESC, c.cart_id
