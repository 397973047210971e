-- Add-to-cart requests served one at a time in seq order: a recursive walk carrying the cart as a map.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, actor_id,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok,
         body
  FROM api_requests WHERE route = 'POST /api/cart/add'),
r2 AS (
  SELECT i, seq, ok, actor_id,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.product_id') END AS pid,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.quantity') END AS raw
  FROM reqs),
r3 AS (
  SELECT r2.*, COALESCE(regexp_matches(raw, '^-?[0-9]+$'), FALSE) AS is_int,
         CASE WHEN regexp_matches(raw, '^-?[0-9]+$') THEN TRY_CAST(raw AS BIGINT) END AS q,
         p.p_id IS NOT NULL AS known, COALESCE(p.quantity, 0) AS stock,
         COALESCE(actor_id, '') || chr(0) || COALESCE(pid, '') AS k
  FROM r2 LEFT JOIN products p ON p.p_id = r2.pid),
base AS (
  SELECT customer_id || chr(0) || product_id AS k, arg_min(quantity, cart_id) AS quantity
  FROM cart GROUP BY customer_id, product_id),
walk(i, seq, outcome, after, cart) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT,
         (SELECT COALESCE(MAP(list(k), list(quantity)), MAP([]::VARCHAR[], []::BIGINT[])) FROM base)
  UNION ALL
  SELECT r.i, r.seq, d.outcome,
         CASE WHEN r.pid IS NULL OR r.pid = '' THEN NULL
              WHEN d.outcome IN ('added', 'updated') THEN COALESCE(w.cart[r.k], 0) + r.q
              WHEN map_contains(w.cart, r.k) THEN w.cart[r.k] END,
         CASE WHEN d.outcome IN ('added', 'updated')
              THEN map_concat(w.cart, MAP([r.k], [COALESCE(w.cart[r.k], 0) + r.q])) ELSE w.cart END
  FROM walk w JOIN r3 r ON r.i = w.i + 1,
  LATERAL (SELECT CASE WHEN NOT r.ok THEN 'bad_request'
                       WHEN r.pid IS NULL OR r.pid = '' OR r.raw IS NULL OR r.raw = '' OR r.q = 0 THEN 'missing_field'
                       WHEN NOT r.is_int OR r.q < 1 THEN 'invalid_quantity'
                       WHEN NOT r.known THEN 'product_not_found'
                       WHEN r.q > r.stock THEN 'insufficient_stock'
                       WHEN map_contains(w.cart, r.k) AND COALESCE(w.cart[r.k], 0) + r.q > r.stock THEN 'exceeds_stock'
                       WHEN map_contains(w.cart, r.k) THEN 'updated'
                       ELSE 'added' END AS outcome) d)
SELECT seq, outcome, CAST(CASE WHEN outcome IN ('added', 'updated') THEN 1 ELSE 0 END AS BIGINT) AS affected_rows,
       CAST(after AS INTEGER) AS cart_quantity
FROM walk WHERE i > 0
