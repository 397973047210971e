-- Checkouts served one at a time in seq order: a recursive walk carrying units taken per product and emptied carts.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, actor_id,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok,
         body
  FROM api_requests WHERE route = 'POST /api/order/checkout'),
r2 AS (SELECT i, seq, actor_id, ok, CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.shipping_address') END AS addr
       FROM reqs),
lines AS (
  SELECT c.customer_id, c.product_id, COALESCE(c.quantity, 0) AS quantity, COALESCE(p.quantity, 0) AS stock
  FROM cart c JOIN products p ON p.p_id = c.product_id),
walk(i, seq, outcome, product_id, available, requested, taken, emptied) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT, NULL::INTEGER,
         MAP([]::VARCHAR[], []::BIGINT[]), []::VARCHAR[]
  UNION ALL
  SELECT r.i, r.seq, d.outcome, d.product_id, d.available, d.requested,
         CASE WHEN d.outcome = 'placed'
              THEN map_concat(w.taken, (SELECT MAP(list(l.product_id), list(COALESCE(w.taken[l.product_id], 0) + l.quantity))
                                        FROM lines l WHERE l.customer_id = r.actor_id))
              ELSE w.taken END,
         CASE WHEN d.outcome = 'placed' THEN list_append(w.emptied, r.actor_id) ELSE w.emptied END
  FROM walk w JOIN r2 r ON r.i = w.i + 1,
  LATERAL (
    SELECT CASE WHEN NOT r.ok THEN 'bad_request'
                WHEN r.addr IS NULL OR r.addr = '' THEN 'missing_address'
                WHEN list_contains(w.emptied, r.actor_id)
                     OR NOT EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = r.actor_id) THEN 'empty_cart'
                WHEN short.product_id IS NOT NULL THEN 'insufficient_stock'
                ELSE 'placed' END AS outcome,
           short.product_id, short.available, short.requested
    FROM (SELECT NULL) dummy
    LEFT JOIN (
      SELECT l.product_id, l.stock - COALESCE(w.taken[l.product_id], 0) AS available, l.quantity AS requested
      FROM lines l
      WHERE l.customer_id = r.actor_id AND l.quantity > l.stock - COALESCE(w.taken[l.product_id], 0)
      ORDER BY l.product_id LIMIT 1) short ON TRUE
  ) d)
SELECT seq, outcome,
       CASE WHEN outcome = 'insufficient_stock' THEN product_id END AS product_id,
       CAST(CASE WHEN outcome = 'insufficient_stock' THEN available END AS BIGINT) AS available,
       CAST(CASE WHEN outcome = 'insufficient_stock' THEN requested END AS INTEGER) AS requested
FROM walk WHERE i > 0
