-- Admin reviews, patches and deletions served one at a time in seq order: a walk carrying what has been deleted.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, route, path_id AS t, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests
  WHERE route IN ('PUT /api/admin/shopkeepers/:id/approve', 'PUT /api/admin/shopkeepers/:id/reject',
                  'PUT /api/admin/products/:id', 'DELETE /api/admin/products/:id', 'DELETE /api/admin/customers/:id',
                  'DELETE /api/admin/shopkeepers/:id')),
f AS (
  SELECT i, seq, route, t, ok, json_keys(b) AS keys,
         json_extract_string(b, '$.pname') AS pname, json_extract_string(b, '$.category') AS category,
         json_extract_string(b, '$.price') AS price, json_extract_string(b, '$.discount') AS discount,
         json_extract_string(b, '$.quantity') AS quantity, json_extract_string(b, '$.file_name') AS file_name
  FROM (SELECT i, seq, route, t, ok, CASE WHEN ok THEN body END AS b FROM reqs) x),
g AS (
  SELECT f.*,
         CASE WHEN route <> 'PUT /api/admin/products/:id' THEN NULL
              WHEN NOT ok THEN 'bad_request'
              WHEN NOT (COALESCE(pname <> '', FALSE) OR COALESCE(category <> '', FALSE) OR COALESCE(price <> '', FALSE)
                        OR COALESCE(list_contains(keys, 'description'), FALSE) OR COALESCE(list_contains(keys, 'discount'), FALSE)
                        OR COALESCE(list_contains(keys, 'quantity'), FALSE) OR COALESCE(list_contains(keys, 'size'), FALSE)
                        OR COALESCE(file_name <> '', FALSE)) THEN 'no_fields'
              WHEN (COALESCE(price <> '', FALSE) AND NOT COALESCE(regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE))
                   OR (COALESCE(list_contains(keys, 'discount'), FALSE)
                       AND NOT COALESCE(regexp_matches(discount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE))
                   OR (COALESCE(list_contains(keys, 'quantity'), FALSE)
                       AND NOT COALESCE(regexp_matches(quantity, '^\s*[+-]?[0-9]+'), FALSE)) THEN 'invalid_number'
         END AS static,
         (SELECT p.shopkeeper_id FROM products p WHERE p.p_id = f.t LIMIT 1) AS owner,
         EXISTS (SELECT 1 FROM products p WHERE p.p_id = f.t) AS is_product,
         EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = f.t) AS is_seller,
         EXISTS (SELECT 1 FROM customers c WHERE c.id = f.t) AS is_buyer,
         EXISTS (SELECT 1 FROM order_items o WHERE o.product_id = f.t) AS sold,
         EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = f.t) AS ordered
  FROM f),
walk(i, seq, route, outcome, sellers_gone, products_gone, buyers_gone) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT r.i, r.seq, r.route, d.outcome,
         CASE WHEN r.route = 'DELETE /api/admin/shopkeepers/:id' AND d.outcome = 'deleted'
              THEN list_append(w.sellers_gone, r.t) ELSE w.sellers_gone END,
         CASE WHEN r.route = 'DELETE /api/admin/products/:id' AND d.outcome = 'deleted'
              THEN list_append(w.products_gone, r.t) ELSE w.products_gone END,
         CASE WHEN r.route = 'DELETE /api/admin/customers/:id' AND d.outcome = 'deleted'
              THEN list_append(w.buyers_gone, r.t) ELSE w.buyers_gone END
  FROM walk w JOIN g r ON r.i = w.i + 1,
  LATERAL (
    SELECT r.is_seller AND NOT list_contains(w.sellers_gone, r.t) AS seller_alive,
           r.is_product AND NOT list_contains(w.products_gone, r.t)
             AND NOT list_contains(w.sellers_gone, COALESCE(r.owner, '')) AS product_alive,
           r.is_buyer AND NOT list_contains(w.buyers_gone, r.t) AS buyer_alive) a,
  LATERAL (
    SELECT CASE
             WHEN r.route LIKE '%/approve' THEN CASE WHEN a.seller_alive THEN 'approved' ELSE 'not_found' END
             WHEN r.route LIKE '%/reject' THEN CASE WHEN a.seller_alive THEN 'rejected' ELSE 'not_found' END
             WHEN r.route = 'PUT /api/admin/products/:id'
               THEN COALESCE(r.static, CASE WHEN a.product_alive THEN 'updated' ELSE 'not_found' END)
             WHEN r.route = 'DELETE /api/admin/products/:id'
               THEN CASE WHEN r.sold AND NOT (r.is_product AND list_contains(w.sellers_gone, COALESCE(r.owner, '')))
                         THEN 'has_orders'
                         WHEN a.product_alive THEN 'deleted' ELSE 'not_found' END
             WHEN r.route = 'DELETE /api/admin/customers/:id'
               THEN CASE WHEN r.ordered THEN 'has_orders' WHEN a.buyer_alive THEN 'deleted' ELSE 'not_found' END
             ELSE CASE WHEN a.seller_alive THEN 'deleted' ELSE 'not_found' END END AS outcome) d)
SELECT seq, route, outcome,
       CAST(CASE WHEN outcome IN ('approved', 'rejected', 'updated', 'deleted') THEN 1 ELSE 0 END AS BIGINT) AS affected_rows
FROM walk WHERE i > 0
