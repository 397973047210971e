-- Units in each buyer's cart, no product lookup.
SELECT cu.id AS customer_id, CAST(COALESCE((SELECT SUM(quantity) FROM cart c WHERE c.customer_id = cu.id), 0) AS BIGINT) AS count
FROM customers cu
