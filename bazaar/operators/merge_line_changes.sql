-- Seller lines after the change feed: each line's highest change_seq row, else the stored row.
WITH ranked AS (
  SELECT id, order_id, product_id, shopkeeper_id, customer_id, quantity, unit_price, subtotal, status, created_at,
         change_seq FROM line_changes
  UNION ALL
  SELECT id, order_id, product_id, shopkeeper_id, customer_id, quantity, unit_price, subtotal, status, created_at,
         -1 FROM shopkeeper_orders)
SELECT id, order_id, product_id, shopkeeper_id, customer_id, quantity, unit_price, subtotal, status, created_at
FROM ranked r
WHERE change_seq = (SELECT MAX(change_seq) FROM ranked x WHERE x.id = r.id)
GROUP BY ALL
