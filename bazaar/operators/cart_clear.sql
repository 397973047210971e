-- Cart clears served one at a time in seq order: a recursive walk carrying the cart as a map.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, actor_id, path_id,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok,
         body
  FROM api_requests WHERE route = 'DELETE /api/cart/clear'),
base AS (
  SELECT customer_id || chr(0) || product_id AS k, arg_min(quantity, cart_id) AS quantity
  FROM cart GROUP BY customer_id, product_id),
r3 AS (SELECT i, seq, COALESCE(actor_id, '') || chr(0) AS pre FROM reqs),
walk(i, seq, outcome, affected, after, cart) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT,
         (SELECT COALESCE(MAP(list(k), list(quantity)), MAP([]::VARCHAR[], []::BIGINT[])) FROM base)
  UNION ALL
  SELECT r.i, r.seq, 'cleared',
         len(list_filter(map_keys(w.cart), lambda x: starts_with(x, r.pre))), NULL,
         map_from_entries(list_filter(map_entries(w.cart), lambda e: NOT starts_with(e.key, r.pre)))
  FROM walk w JOIN r3 r ON r.i = w.i + 1)
SELECT seq, outcome, CAST(affected AS BIGINT) AS affected_rows FROM walk WHERE i > 0
