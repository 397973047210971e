-- The five newest listings of each seller.
SELECT shopkeeper_id, CAST(rnk AS INTEGER) AS rank, p_id, pname, quantity, price FROM (
  SELECT p.*, (SELECT COUNT(*) FROM products q
               WHERE q.shopkeeper_id = p.shopkeeper_id
                 AND ((q.created_at > p.created_at) OR (q.created_at IS NOT NULL AND p.created_at IS NULL)
                      OR (q.created_at IS NOT DISTINCT FROM p.created_at AND q.p_id < p.p_id))) + 1 AS rnk
  FROM products p) t
WHERE rnk <= 5
