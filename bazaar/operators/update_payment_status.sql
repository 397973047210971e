-- Payment-status requests: accepted when the body is an object, the status allowed and the order known.
WITH r AS (
  SELECT seq, path_id, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests WHERE route = 'PUT /api/admin/orders/:order_id/payment'),
f AS (SELECT seq, path_id, ok, CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body END, '$.payment_status') END AS ps
      FROM r),
o AS (SELECT seq, CASE WHEN NOT ok THEN 'bad_request'
                       WHEN ps IS NULL OR ps NOT IN ('pending', 'paid', 'failed') THEN 'invalid_status'
                       WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = f.path_id) THEN 'not_found'
                       ELSE 'updated' END AS outcome
      FROM f)
SELECT seq, outcome, CAST(CASE WHEN outcome = 'updated' THEN 1 ELSE 0 END AS BIGINT) AS affected_rows FROM o
