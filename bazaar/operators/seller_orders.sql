-- One row per seller and order with header, buyer contact and the seller's own totals.
SELECT g.shopkeeper_id, g.order_id, h.status AS overall_status, h.payment_status, h.created_at, h.shipping_address,
       c.full_name AS customer_name, c.email AS customer_email, c.mobile AS customer_mobile,
       g.products_count, g.total_quantity, g.shopkeeper_total
FROM (SELECT shopkeeper_id, order_id, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products_count,
             CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(subtotal) AS DECIMAL(20,2)) AS shopkeeper_total
      FROM shopkeeper_orders GROUP BY shopkeeper_id, order_id) g
JOIN order_headers h ON h.order_id = g.order_id
JOIN customers c ON c.id = h.customer_id
ORDER BY h.created_at DESC NULLS LAST, g.order_id, g.shopkeeper_id
