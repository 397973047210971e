-- Ten best-selling products by units, lines whose product, seller and header exist.
WITH sold AS (
  SELECT p.p_id, p.pname, p.category, p.image, s.shop_name,
         CAST(SUM(oi.quantity) AS BIGINT) AS total_sold,
         CAST(SUM(oi.subtotal) AS DECIMAL(20,2)) AS total_revenue
  FROM order_items oi
  JOIN products p ON p.p_id = oi.product_id
  JOIN shopkeepers s ON s.id = p.shopkeeper_id
  JOIN order_headers h ON h.order_id = oi.order_id
  GROUP BY p.p_id, p.pname, p.category, p.image, s.shop_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sold DESC, p_id) AS INTEGER) AS rank,
       p_id, pname, category, image, shop_name, total_sold, total_revenue
FROM sold
ORDER BY rank
LIMIT 10
