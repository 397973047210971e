-- Each seller's view of each order it sells into: header, buyer, and only its own lines, sorted by line id.
WITH g AS (
  SELECT o.shopkeeper_id, o.order_id, COUNT(*) AS items_count, SUM(o.quantity) AS total_quantity,
         SUM(o.subtotal) AS seller_total,
         list({'id': o.id, 'product_id': o.product_id, 'pname': p.pname, 'image': p.image, 'quantity': o.quantity,
               'unit_price': o.unit_price, 'subtotal': o.subtotal, 'status': o.status}
              ORDER BY o.id, o.product_id, p.pname, p.image, o.quantity, o.unit_price, o.subtotal, o.status) AS lines
  FROM shopkeeper_orders o LEFT JOIN products p ON p.p_id = o.product_id
  GROUP BY o.shopkeeper_id, o.order_id)
SELECT g.shopkeeper_id, g.order_id, h.status, h.payment_status, h.total_amount, h.created_at, h.shipping_address,
       c.full_name AS customer_name, c.email AS customer_email,
       CAST(g.items_count AS BIGINT) AS items_count, CAST(g.total_quantity AS BIGINT) AS total_quantity,
       CAST(g.seller_total AS DECIMAL(20,2)) AS seller_total, g.lines
FROM g JOIN order_headers h ON h.order_id = g.order_id LEFT JOIN customers c ON c.id = h.customer_id
