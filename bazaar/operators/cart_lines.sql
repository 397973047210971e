-- Cart rows priced at current prices, unrounded, newest first.
SELECT c.cart_id, c.customer_id, c.product_id, c.quantity, c.added_at, p.pname, p.price, p.discount, p.category,
       p.quantity AS available_stock,
       CAST(p.price * (100 - COALESCE(p.discount, 0)) * 0.01 AS DECIMAL(20,6)) AS final_price,
       CAST(p.price * (100 - COALESCE(p.discount, 0)) * 0.01 * c.quantity AS DECIMAL(31,6)) AS subtotal,
       '/uploads/' || p.image AS image_url
FROM cart c JOIN products p ON p.p_id = c.product_id
ORDER BY c.added_at DESC, c.cart_id
