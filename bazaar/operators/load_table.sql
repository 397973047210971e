-- The products table as stored.
SELECT p_id, pname, description, category, size, quantity, price, discount, image, shopkeeper_id, created_at FROM products
