-- Per buyer: units, amount at current prices and lines; zeros for an empty cart.
SELECT cu.id AS customer_id,
       CAST(COALESCE((SELECT SUM(c.quantity) FROM cart c JOIN products p ON p.p_id = c.product_id WHERE c.customer_id = cu.id), 0) AS BIGINT) AS total_items,
       CAST(COALESCE((SELECT SUM(p.price * (100 - COALESCE(p.discount, 0)) * 0.01 * c.quantity) FROM cart c JOIN products p ON p.p_id = c.product_id WHERE c.customer_id = cu.id), 0) AS DECIMAL(38,6)) AS total_amount,
       CAST((SELECT COUNT(*) FROM cart c JOIN products p ON p.p_id = c.product_id WHERE c.customer_id = cu.id) AS BIGINT) AS items_count
FROM customers cu
