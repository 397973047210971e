-- Seller deletions: the first request for an existing seller removes it, its listings, their lines and its seller lines.
WITH r AS (SELECT seq, path_id FROM api_requests WHERE route = 'DELETE /api/admin/shopkeepers/:id'),
f AS (SELECT seq, path_id, EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = r.path_id) AS known FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY path_id, known ORDER BY seq) AS k FROM f)
SELECT seq,
       CASE WHEN known AND k = 1 THEN 'deleted' ELSE 'not_found' END AS outcome,
       CAST(CASE WHEN known AND k = 1 THEN 1 ELSE 0 END AS BIGINT) AS affected_rows,
       CAST(CASE WHEN known AND k = 1 THEN (SELECT COUNT(*) FROM products p WHERE p.shopkeeper_id = g.path_id) ELSE 0 END AS BIGINT) AS products_removed,
       CAST(CASE WHEN known AND k = 1 THEN (SELECT COUNT(*) FROM order_items i JOIN products p ON p.p_id = i.product_id
                                            WHERE p.shopkeeper_id = g.path_id) ELSE 0 END AS BIGINT) AS lines_removed,
       CAST(CASE WHEN known AND k = 1 THEN (SELECT COUNT(*) FROM shopkeeper_orders o WHERE o.shopkeeper_id = g.path_id) ELSE 0 END AS BIGINT) AS seller_lines_removed
FROM g
