-- All cart requests served one at a time in seq order (sync items in list order): a walk over events with the cart as a map.
WITH RECURSIVE
reqs AS (
  SELECT seq, route, actor_id, path_id, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests
  WHERE route IN ('POST /api/cart/add', 'PUT /api/cart/update', 'DELETE /api/cart/remove/:product_id',
                  'DELETE /api/cart/clear', 'POST /api/cart/sync')),
b AS (SELECT reqs.*, CASE WHEN ok THEN body END AS j FROM reqs),
items AS (
  SELECT seq, route, actor_id, CAST(p AS INTEGER) AS pos,
         json_extract_string(j, '$.items[' || p || '].product_id') AS pid,
         json_extract_string(j, '$.items[' || p || '].quantity') AS raw
  FROM b, unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS u(p)
  WHERE route = 'POST /api/cart/sync' AND json_type(j, '$.items') = 'ARRAY'),
singles AS (
  SELECT seq, route, actor_id, 0 AS pos,
         CASE WHEN route = 'DELETE /api/cart/remove/:product_id' THEN path_id ELSE json_extract_string(j, '$.product_id') END AS pid,
         json_extract_string(j, '$.quantity') AS raw, ok, json_type(j, '$.quantity') IS NOT NULL AS has_q
  FROM b WHERE route <> 'POST /api/cart/sync'),
ev AS (
  SELECT row_number() OVER (ORDER BY e.seq, e.pos) AS i, e.*,
         COALESCE(regexp_matches(e.raw, '^-?[0-9]+$'), FALSE) AS is_int,
         CASE WHEN regexp_matches(e.raw, '^-?[0-9]+$') THEN TRY_CAST(e.raw AS BIGINT) END AS q,
         p.p_id IS NOT NULL AS known, COALESCE(p.quantity, 0) AS stock,
         COALESCE(e.actor_id, '') || chr(0) || COALESCE(e.pid, '') AS k, COALESCE(e.actor_id, '') || chr(0) AS pre
  FROM (SELECT seq, route, actor_id, pos, pid, raw, ok, has_q FROM singles
        UNION ALL SELECT seq, route, actor_id, pos, pid, raw, TRUE, TRUE FROM items) e
  LEFT JOIN products p ON p.p_id = e.pid),
base AS (
  SELECT customer_id || chr(0) || product_id AS k, arg_min(quantity, cart_id) AS quantity
  FROM cart GROUP BY customer_id, product_id),
walk(i, seq, route, outcome, affected, cart) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT,
         (SELECT COALESCE(MAP(list(k), list(quantity)), MAP([]::VARCHAR[], []::BIGINT[])) FROM base)
  UNION ALL
  SELECT r.i, r.seq, r.route, d.outcome, d.affected, d.cart
  FROM walk w JOIN ev r ON r.i = w.i + 1,
  LATERAL (SELECT map_contains(w.cart, r.k) AS has, COALESCE(w.cart[r.k], 0) AS cur) s,
  LATERAL (
    SELECT CASE r.route
             WHEN 'POST /api/cart/add' THEN
               CASE WHEN NOT r.ok THEN 'bad_request'
                    WHEN COALESCE(r.pid, '') = '' OR COALESCE(r.raw, '') = '' OR r.q = 0 THEN 'missing_field'
                    WHEN NOT r.is_int OR r.q < 1 THEN 'invalid_quantity'
                    WHEN NOT r.known THEN 'product_not_found'
                    WHEN r.q > r.stock THEN 'insufficient_stock'
                    WHEN s.has AND s.cur + r.q > r.stock THEN 'exceeds_stock'
                    WHEN s.has THEN 'updated' ELSE 'added' END
             WHEN 'PUT /api/cart/update' THEN
               CASE WHEN NOT r.ok THEN 'bad_request'
                    WHEN COALESCE(r.pid, '') = '' OR NOT r.has_q THEN 'missing_field'
                    WHEN NOT r.is_int OR r.q < 0 THEN 'invalid_quantity'
                    WHEN r.q = 0 THEN 'removed'
                    WHEN NOT r.known THEN 'product_not_found'
                    WHEN r.q > r.stock THEN 'insufficient_stock'
                    WHEN NOT s.has THEN 'not_in_cart' ELSE 'updated' END
             WHEN 'DELETE /api/cart/remove/:product_id' THEN CASE WHEN s.has THEN 'removed' ELSE 'not_found' END
             WHEN 'DELETE /api/cart/clear' THEN 'cleared'
             ELSE CASE WHEN COALESCE(r.pid, '') = '' OR COALESCE(r.raw, '') = '' OR NOT r.is_int OR r.q = 0 THEN 'invalid_item'
                       WHEN NOT r.known THEN 'product_not_found'
                       WHEN least(r.q, r.stock) <= 0 THEN 'out_of_stock' ELSE 'synced' END
           END AS outcome) o,
  LATERAL (
    SELECT o.outcome,
           CASE WHEN r.route = 'DELETE /api/cart/clear'
                THEN len(list_filter(map_keys(w.cart), lambda x: starts_with(x, r.pre)))
                WHEN o.outcome IN ('added', 'updated', 'synced') THEN 1
                WHEN o.outcome = 'removed' AND s.has THEN 1 ELSE 0 END AS affected,
           CASE WHEN r.route = 'DELETE /api/cart/clear'
                THEN map_from_entries(list_filter(map_entries(w.cart), lambda e: NOT starts_with(e.key, r.pre)))
                WHEN o.outcome = 'removed'
                THEN map_from_entries(list_filter(map_entries(w.cart), lambda e: e.key <> r.k))
                WHEN o.outcome IN ('added', 'updated') AND r.route = 'POST /api/cart/add'
                THEN map_concat(w.cart, MAP([r.k], [s.cur + r.q]))
                WHEN o.outcome = 'updated' THEN map_concat(w.cart, MAP([r.k], [r.q]))
                WHEN o.outcome = 'synced'
                THEN map_concat(w.cart, MAP([r.k], [CASE WHEN s.has THEN least(s.cur + least(r.q, r.stock), r.stock)
                                                         ELSE least(r.q, r.stock) END]))
                ELSE w.cart END AS cart) d)
SELECT q.seq, q.route,
       CASE WHEN q.route = 'POST /api/cart/sync'
            THEN CASE WHEN q.ok AND json_type(q.j, '$.items') = 'ARRAY' THEN 'synced' ELSE 'bad_request' END
            WHEN q.route = 'DELETE /api/cart/clear' THEN 'cleared'
            ELSE (SELECT w.outcome FROM walk w WHERE w.seq = q.seq LIMIT 1) END AS outcome,
       CAST(COALESCE((SELECT SUM(w.affected) FROM walk w WHERE w.seq = q.seq AND w.i > 0), 0) AS BIGINT) AS affected_rows
FROM b q
