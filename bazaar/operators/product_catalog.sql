-- Every listing with its seller's shop name, newest first.
SELECT p.*, (SELECT MIN(s.shop_name) FROM shopkeepers s WHERE s.id = p.shopkeeper_id) AS shop_name
FROM products p
ORDER BY p.created_at DESC NULLS LAST, p.p_id
