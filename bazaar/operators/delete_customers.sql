-- Buyer deletions: refused with orders; the first request for an existing buyer deletes it and its cart.
WITH r AS (SELECT seq, path_id FROM api_requests WHERE route = 'DELETE /api/admin/customers/:id'),
f AS (SELECT seq, path_id,
             EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = r.path_id) AS has_orders,
             EXISTS (SELECT 1 FROM customers c WHERE c.id = r.path_id) AS known FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY path_id, (NOT has_orders AND known) ORDER BY seq) AS k FROM f)
SELECT seq,
       CASE WHEN has_orders THEN 'has_orders' WHEN NOT known OR k > 1 THEN 'not_found' ELSE 'deleted' END AS outcome,
       CAST(CASE WHEN NOT has_orders AND known AND k = 1 THEN 1 ELSE 0 END AS BIGINT) AS affected_rows,
       CAST(CASE WHEN NOT has_orders AND known AND k = 1
                 THEN (SELECT COUNT(*) FROM cart c WHERE c.customer_id = g.path_id) ELSE 0 END AS BIGINT) AS cart_rows_removed
FROM g
