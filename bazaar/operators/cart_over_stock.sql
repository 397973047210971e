-- Cart lines asking for more than the product's stock (NULL stock as 0).
SELECT c.cart_id, c.customer_id, c.product_id, c.quantity, CAST(COALESCE(p.quantity, 0) AS INTEGER) AS stock
FROM cart c JOIN products p ON p.p_id = c.product_id
WHERE c.quantity > COALESCE(p.quantity, 0)
