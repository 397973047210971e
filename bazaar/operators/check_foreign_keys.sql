-- Orphans of the twelve foreign keys.
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, CAST(p_id AS VARCHAR) AS row_key, 'shopkeeper_id' AS column_name, 'orphan' AS rule FROM products x WHERE shopkeeper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = x.shopkeeper_id)
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'shopkeeper_id', 'orphan' FROM shopkeeper_orders x WHERE shopkeeper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = x.shopkeeper_id)
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'shopkeeper_id', 'orphan' FROM order_status_history x WHERE shopkeeper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = x.shopkeeper_id)
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'customer_id', 'orphan' FROM cart x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers s WHERE s.id = x.customer_id)
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'customer_id', 'orphan' FROM order_headers x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers s WHERE s.id = x.customer_id)
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'customer_id', 'orphan' FROM shopkeeper_orders x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers s WHERE s.id = x.customer_id)
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'product_id', 'orphan' FROM cart x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products s WHERE s.p_id = x.product_id)
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'product_id', 'orphan' FROM order_items x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products s WHERE s.p_id = x.product_id)
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'product_id', 'orphan' FROM shopkeeper_orders x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products s WHERE s.p_id = x.product_id)
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_id', 'orphan' FROM order_items x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers s WHERE s.order_id = x.order_id)
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'order_id', 'orphan' FROM shopkeeper_orders x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers s WHERE s.order_id = x.order_id)
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'order_id', 'orphan' FROM order_status_history x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers s WHERE s.order_id = x.order_id)
) t
