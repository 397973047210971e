-- Admin order-status requests: accepted for one of the five statuses when the order exists.
WITH r AS (
  SELECT seq, path_id, COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok, body FROM api_requests WHERE route = 'PUT /api/admin/orders/:order_id/status'),
f AS (SELECT seq, path_id, ok,
             CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.status') END AS st,
             CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.note') END AS note,
             EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = r.path_id) AS known,
             (SELECT COUNT(*) FROM shopkeeper_orders o WHERE o.order_id = r.path_id) AS n
      FROM r),
o AS (SELECT *, CASE WHEN NOT ok THEN 'bad_request'
                     WHEN st IS NULL OR st NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'invalid_status'
                     WHEN NOT known THEN 'not_found' ELSE 'updated' END AS outcome
      FROM f)
SELECT seq, outcome, CAST(CASE WHEN outcome = 'updated' THEN 1 ELSE 0 END AS BIGINT) AS affected_rows,
       CAST(CASE WHEN outcome = 'updated' THEN n ELSE 0 END AS BIGINT) AS lines_updated,
       CASE WHEN outcome = 'updated' THEN CASE WHEN note IS NULL OR note = '' THEN 'Status updated to ' || st || ' by admin' ELSE note END END AS note_logged
FROM o
