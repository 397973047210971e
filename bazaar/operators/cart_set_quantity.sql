-- Cart quantity updates served one at a time in seq order: a recursive walk carrying the cart as a map.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, actor_id, path_id,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok,
         body
  FROM api_requests WHERE route = 'PUT /api/cart/update'),
base AS (
  SELECT customer_id || chr(0) || product_id AS k, arg_min(quantity, cart_id) AS quantity
  FROM cart GROUP BY customer_id, product_id),
r2 AS (
  SELECT reqs.i, reqs.seq, reqs.ok, reqs.actor_id,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.product_id') END AS pid,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.quantity') END AS raw,
         CASE WHEN ok THEN json_type(CASE WHEN ok THEN body END, '$.quantity') IS NOT NULL END AS has_q
  FROM reqs),
r3 AS (
  SELECT r2.*, COALESCE(regexp_matches(raw, '^-?[0-9]+$'), FALSE) AS is_int,
         CASE WHEN regexp_matches(raw, '^-?[0-9]+$') THEN TRY_CAST(raw AS BIGINT) END AS q,
         p.p_id IS NOT NULL AS known, COALESCE(p.quantity, 0) AS stock,
         COALESCE(actor_id, '') || chr(0) || COALESCE(pid, '') AS k
  FROM r2 LEFT JOIN products p ON p.p_id = r2.pid),
walk(i, seq, outcome, affected, after, cart) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT,
         (SELECT COALESCE(MAP(list(k), list(quantity)), MAP([]::VARCHAR[], []::BIGINT[])) FROM base)
  UNION ALL
  SELECT r.i, r.seq, d.outcome,
         CASE WHEN d.outcome = 'updated' THEN 1 WHEN d.outcome = 'removed' AND map_contains(w.cart, r.k) THEN 1 ELSE 0 END,
         CASE WHEN r.pid IS NULL OR r.pid = '' OR d.outcome = 'removed' THEN NULL
              WHEN d.outcome = 'updated' THEN r.q
              WHEN map_contains(w.cart, r.k) THEN w.cart[r.k] END,
         CASE WHEN d.outcome = 'updated' THEN map_concat(w.cart, MAP([r.k], [r.q]))
              WHEN d.outcome = 'removed' THEN map_from_entries(list_filter(map_entries(w.cart), lambda e: e.key <> r.k))
              ELSE w.cart END
  FROM walk w JOIN r3 r ON r.i = w.i + 1,
  LATERAL (SELECT CASE WHEN NOT r.ok THEN 'bad_request'
                       WHEN r.pid IS NULL OR r.pid = '' OR NOT r.has_q THEN 'missing_field'
                       WHEN NOT r.is_int OR r.q < 0 THEN 'invalid_quantity'
                       WHEN r.q = 0 THEN 'removed'
                       WHEN NOT r.known THEN 'product_not_found'
                       WHEN r.q > r.stock THEN 'insufficient_stock'
                       WHEN NOT map_contains(w.cart, r.k) THEN 'not_in_cart'
                       ELSE 'updated' END AS outcome) d)
SELECT seq, outcome, CAST(affected AS BIGINT) AS affected_rows, CAST(after AS INTEGER) AS cart_quantity
FROM walk WHERE i > 0
