-- Offer feed: discounted price to the cent, sale and stock flags, display fallbacks.
SELECT p_id, pname, price, discount,
       CAST(ROUND(price * (100 - COALESCE(discount, 0)) * 0.01, 2) AS DECIMAL(12,2)) AS final_price,
       COALESCE(discount > 0, FALSE) AS on_sale,
       COALESCE(quantity > 0, FALSE) AS available,
       CASE WHEN description IS NULL OR description = '' THEN 'No description' ELSE description END AS display_description,
       CASE WHEN size IS NULL OR size = '' THEN 'One Size' ELSE size END AS display_size,
       CASE WHEN image IS NULL OR image = '' THEN 'default.jpg' ELSE image END AS display_image
FROM products
