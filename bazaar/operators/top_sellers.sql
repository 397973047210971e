-- Ten sellers by sales with each seller line counted once.
WITH sales AS (
  SELECT shopkeeper_id, COUNT(DISTINCT order_id) AS orders_count, SUM(subtotal) AS total_sales
  FROM shopkeeper_orders GROUP BY shopkeeper_id),
listings AS (SELECT shopkeeper_id, COUNT(*) AS n FROM products GROUP BY shopkeeper_id),
rows AS (
  SELECT s.id, s.shop_name, s.full_name, s.email, CAST(sa.orders_count AS BIGINT) AS orders_count,
         CAST(COALESCE(l.n, 0) AS BIGINT) AS products_count,
         CAST(sa.total_sales AS DECIMAL(20,2)) AS total_sales
  FROM shopkeepers s JOIN sales sa ON sa.shopkeeper_id = s.id
  LEFT JOIN listings l ON l.shopkeeper_id = s.id
  WHERE sa.total_sales > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, id) AS INTEGER) AS rank, *
FROM rows ORDER BY rank LIMIT 10
