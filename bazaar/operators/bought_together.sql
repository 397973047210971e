-- Lift of every pair of products that some order holds.
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT p.*, orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_items) / (orders_a * orders_b) AS lift
FROM (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
         (SELECT count(*) FROM held h WHERE h.product_id = a.product_id) AS orders_a,
         (SELECT count(*) FROM held h WHERE h.product_id = b.product_id) AS orders_b
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id) p
