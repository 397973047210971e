-- Listings are counted per seller first, then put beside the sellers.
WITH listings AS (SELECT shopkeeper_id, count(*) AS n FROM products GROUP BY ALL)
SELECT columns('^(id|full_name|email|mobile|shop_name|registration_no|status|verified)$'), coalesce(n, 0)::BIGINT,
       created_at::DATE::VARCHAR, coalesce(nullif(citizenship_image, ''), 'default-document.jpg')
FROM shopkeepers LEFT JOIN listings ON id = shopkeeper_id
ORDER BY created_at DESC, id
