-- Every declared-rule violation of the nine shop tables: NOT NULL, length, enum, duplicate keys.
SELECT DISTINCT * FROM (
  SELECT NULL AS table_name, NULL AS row_key, NULL AS column_name, NULL AS rule WHERE FALSE
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'id', 'not_null' FROM admins WHERE id IS NULL
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'id', 'too_long' FROM admins WHERE length(id) > 10
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'full_name', 'not_null' FROM admins WHERE full_name IS NULL
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'full_name', 'too_long' FROM admins WHERE length(full_name) > 100
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'email', 'not_null' FROM admins WHERE email IS NULL
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'email', 'too_long' FROM admins WHERE length(email) > 100
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'mobile', 'too_long' FROM admins WHERE length(mobile) > 15
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'id', 'duplicate_key' FROM admins x WHERE id IS NOT NULL AND (SELECT COUNT(*) FROM admins y WHERE y.id = x.id) > 1
  UNION ALL SELECT 'admins', CAST(id AS VARCHAR), 'email', 'duplicate_unique' FROM admins x WHERE x.email IS NOT NULL AND (SELECT COUNT(*) FROM admins y WHERE lower(y.email) = lower(x.email)) > 1
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'id', 'not_null' FROM customers WHERE id IS NULL
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'id', 'too_long' FROM customers WHERE length(id) > 10
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'full_name', 'not_null' FROM customers WHERE full_name IS NULL
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'full_name', 'too_long' FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'email', 'not_null' FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'email', 'too_long' FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'mobile', 'too_long' FROM customers WHERE length(mobile) > 15
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'id', 'duplicate_key' FROM customers x WHERE id IS NOT NULL AND (SELECT COUNT(*) FROM customers y WHERE y.id = x.id) > 1
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'email', 'duplicate_unique' FROM customers x WHERE x.email IS NOT NULL AND (SELECT COUNT(*) FROM customers y WHERE lower(y.email) = lower(x.email)) > 1
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'id', 'not_null' FROM shopkeepers WHERE id IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'id', 'too_long' FROM shopkeepers WHERE length(id) > 10
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'full_name', 'not_null' FROM shopkeepers WHERE full_name IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'full_name', 'too_long' FROM shopkeepers WHERE length(full_name) > 100
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'email', 'not_null' FROM shopkeepers WHERE email IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'email', 'too_long' FROM shopkeepers WHERE length(email) > 100
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'mobile', 'not_null' FROM shopkeepers WHERE mobile IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'mobile', 'too_long' FROM shopkeepers WHERE length(mobile) > 15
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'shop_name', 'not_null' FROM shopkeepers WHERE shop_name IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'shop_name', 'too_long' FROM shopkeepers WHERE length(shop_name) > 200
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'shop_address', 'not_null' FROM shopkeepers WHERE shop_address IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'registration_no', 'not_null' FROM shopkeepers WHERE registration_no IS NULL
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'registration_no', 'too_long' FROM shopkeepers WHERE length(registration_no) > 50
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'citizenship_image', 'too_long' FROM shopkeepers WHERE length(citizenship_image) > 255
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'status', 'bad_enum' FROM shopkeepers WHERE status IS NOT NULL AND status NOT IN ('pending', 'approved', 'rejected')
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'id', 'duplicate_key' FROM shopkeepers x WHERE id IS NOT NULL AND (SELECT COUNT(*) FROM shopkeepers y WHERE y.id = x.id) > 1
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'email', 'duplicate_unique' FROM shopkeepers x WHERE x.email IS NOT NULL AND (SELECT COUNT(*) FROM shopkeepers y WHERE lower(y.email) = lower(x.email)) > 1
  UNION ALL SELECT 'shopkeepers', CAST(id AS VARCHAR), 'registration_no', 'duplicate_unique' FROM shopkeepers x WHERE x.registration_no IS NOT NULL AND (SELECT COUNT(*) FROM shopkeepers y WHERE lower(y.registration_no) = lower(x.registration_no)) > 1
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'p_id', 'not_null' FROM products WHERE p_id IS NULL
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'p_id', 'too_long' FROM products WHERE length(p_id) > 10
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'pname', 'not_null' FROM products WHERE pname IS NULL
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'pname', 'too_long' FROM products WHERE length(pname) > 200
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'category', 'not_null' FROM products WHERE category IS NULL
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'category', 'too_long' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'size', 'too_long' FROM products WHERE length(size) > 255
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'price', 'not_null' FROM products WHERE price IS NULL
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'image', 'too_long' FROM products WHERE length(image) > 255
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'shopkeeper_id', 'not_null' FROM products WHERE shopkeeper_id IS NULL
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'shopkeeper_id', 'too_long' FROM products WHERE length(shopkeeper_id) > 10
  UNION ALL SELECT 'products', CAST(p_id AS VARCHAR), 'p_id', 'duplicate_key' FROM products x WHERE p_id IS NOT NULL AND (SELECT COUNT(*) FROM products y WHERE y.p_id = x.p_id) > 1
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'cart_id', 'not_null' FROM cart WHERE cart_id IS NULL
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'customer_id', 'not_null' FROM cart WHERE customer_id IS NULL
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'customer_id', 'too_long' FROM cart WHERE length(customer_id) > 10
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'product_id', 'not_null' FROM cart WHERE product_id IS NULL
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'product_id', 'too_long' FROM cart WHERE length(product_id) > 10
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'cart_id', 'duplicate_key' FROM cart x WHERE cart_id IS NOT NULL AND (SELECT COUNT(*) FROM cart y WHERE y.cart_id = x.cart_id) > 1
  UNION ALL SELECT 'cart', CAST(cart_id AS VARCHAR), 'customer_id,product_id', 'duplicate_unique' FROM cart x WHERE x.customer_id IS NOT NULL AND x.product_id IS NOT NULL AND (SELECT COUNT(*) FROM cart y WHERE y.customer_id = x.customer_id AND y.product_id = x.product_id) > 1
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'order_id', 'not_null' FROM order_headers WHERE order_id IS NULL
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'order_id', 'too_long' FROM order_headers WHERE length(order_id) > 15
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'customer_id', 'not_null' FROM order_headers WHERE customer_id IS NULL
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'customer_id', 'too_long' FROM order_headers WHERE length(customer_id) > 10
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'total_amount', 'not_null' FROM order_headers WHERE total_amount IS NULL
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'status', 'bad_enum' FROM order_headers WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'payment_status', 'bad_enum' FROM order_headers WHERE payment_status IS NOT NULL AND payment_status NOT IN ('pending', 'paid', 'failed')
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), 'order_id', 'duplicate_key' FROM order_headers x WHERE order_id IS NOT NULL AND (SELECT COUNT(*) FROM order_headers y WHERE y.order_id = x.order_id) > 1
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_item_id', 'not_null' FROM order_items WHERE order_item_id IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_id', 'not_null' FROM order_items WHERE order_id IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_id', 'too_long' FROM order_items WHERE length(order_id) > 15
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'product_id', 'not_null' FROM order_items WHERE product_id IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'product_id', 'too_long' FROM order_items WHERE length(product_id) > 10
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'quantity', 'not_null' FROM order_items WHERE quantity IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'unit_price', 'not_null' FROM order_items WHERE unit_price IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'subtotal', 'not_null' FROM order_items WHERE subtotal IS NULL
  UNION ALL SELECT 'order_items', CAST(order_item_id AS VARCHAR), 'order_item_id', 'duplicate_key' FROM order_items x WHERE order_item_id IS NOT NULL AND (SELECT COUNT(*) FROM order_items y WHERE y.order_item_id = x.order_item_id) > 1
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'id', 'not_null' FROM shopkeeper_orders WHERE id IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'order_id', 'not_null' FROM shopkeeper_orders WHERE order_id IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'order_id', 'too_long' FROM shopkeeper_orders WHERE length(order_id) > 15
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'product_id', 'not_null' FROM shopkeeper_orders WHERE product_id IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'product_id', 'too_long' FROM shopkeeper_orders WHERE length(product_id) > 10
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'shopkeeper_id', 'not_null' FROM shopkeeper_orders WHERE shopkeeper_id IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'shopkeeper_id', 'too_long' FROM shopkeeper_orders WHERE length(shopkeeper_id) > 10
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'customer_id', 'not_null' FROM shopkeeper_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'customer_id', 'too_long' FROM shopkeeper_orders WHERE length(customer_id) > 10
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'quantity', 'not_null' FROM shopkeeper_orders WHERE quantity IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'unit_price', 'not_null' FROM shopkeeper_orders WHERE unit_price IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'subtotal', 'not_null' FROM shopkeeper_orders WHERE subtotal IS NULL
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'status', 'bad_enum' FROM shopkeeper_orders WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'shopkeeper_orders', CAST(id AS VARCHAR), 'id', 'duplicate_key' FROM shopkeeper_orders x WHERE id IS NOT NULL AND (SELECT COUNT(*) FROM shopkeeper_orders y WHERE y.id = x.id) > 1
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'history_id', 'not_null' FROM order_status_history WHERE history_id IS NULL
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'order_id', 'not_null' FROM order_status_history WHERE order_id IS NULL
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'order_id', 'too_long' FROM order_status_history WHERE length(order_id) > 15
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'shopkeeper_id', 'too_long' FROM order_status_history WHERE length(shopkeeper_id) > 10
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'status', 'not_null' FROM order_status_history WHERE status IS NULL
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'status', 'too_long' FROM order_status_history WHERE length(status) > 50
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'updated_by', 'not_null' FROM order_status_history WHERE updated_by IS NULL
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'updated_by', 'bad_enum' FROM order_status_history WHERE updated_by IS NOT NULL AND updated_by NOT IN ('admin', 'shopkeeper', 'system')
  UNION ALL SELECT 'order_status_history', CAST(history_id AS VARCHAR), 'history_id', 'duplicate_key' FROM order_status_history x WHERE history_id IS NOT NULL AND (SELECT COUNT(*) FROM order_status_history y WHERE y.history_id = x.history_id) > 1
) t
