-- Orders whose stored total differs from the sum of their line subtotals.
SELECT * FROM (
  SELECT h.order_id, h.total_amount,
         CAST(COALESCE((SELECT SUM(subtotal) FROM order_items i WHERE i.order_id = h.order_id), 0) AS DECIMAL(20,2)) AS lines_total,
         CAST(h.total_amount - COALESCE((SELECT SUM(subtotal) FROM order_items i WHERE i.order_id = h.order_id), 0) AS DECIMAL(21,2)) AS difference,
         CAST((SELECT COUNT(*) FROM order_items i WHERE i.order_id = h.order_id) AS BIGINT) AS line_count
  FROM order_headers h) t
WHERE total_amount IS DISTINCT FROM lines_total
