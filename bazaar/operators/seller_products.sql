-- Each seller's listings, newest first.
SELECT * FROM products ORDER BY shopkeeper_id, created_at DESC NULLS LAST, p_id
