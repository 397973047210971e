-- Sign-ups served one at a time in seq order: a recursive walk carrying taken emails, registration numbers and ids.
WITH RECURSIVE
reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests WHERE route = 'POST /signup'),
f AS (
  SELECT i, seq, ok,
         json_extract_string(b, '$.role') AS role, json_extract_string(b, '$.full_name') AS full_name,
         json_extract_string(b, '$.email') AS email, json_extract_string(b, '$.mobile') AS mobile,
         json_extract_string(b, '$.shop_name') AS shop_name, json_extract_string(b, '$.shop_address') AS shop_address,
         json_extract_string(b, '$.registration_no') AS reg
  FROM (SELECT i, seq, ok, CASE WHEN ok THEN body END AS b FROM reqs) x),
walk(i, seq, outcome, account_id, emails, regs, cmax, smax) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
         (SELECT list(DISTINCT lower(email)) FROM (SELECT email FROM admins UNION ALL SELECT email FROM customers
                                                   UNION ALL SELECT email FROM shopkeepers) a WHERE email IS NOT NULL),
         (SELECT COALESCE(list(DISTINCT lower(registration_no)), []) FROM shopkeepers WHERE registration_no IS NOT NULL),
         (SELECT COALESCE(MAX(TRY_CAST(substr(id, 2) AS BIGINT)), 11110) FROM customers WHERE regexp_matches(id, '^C[0-9]+$')),
         (SELECT COALESCE(MAX(TRY_CAST(substr(id, 2) AS BIGINT)), 1110) FROM shopkeepers WHERE regexp_matches(id, '^S[0-9]+$'))
  UNION ALL
  SELECT r.i, r.seq, d.outcome,
         CASE WHEN d.outcome = 'created' AND lower(r.role) = 'customer' THEN 'C' || CAST(w.cmax + 1 AS VARCHAR)
              WHEN d.outcome = 'created' THEN 'S' || CAST(w.smax + 1 AS VARCHAR) END,
         CASE WHEN d.outcome = 'created' THEN list_append(w.emails, lower(r.email)) ELSE w.emails END,
         CASE WHEN d.outcome = 'created' AND lower(r.role) = 'shopkeeper' THEN list_append(w.regs, lower(r.reg))
              ELSE w.regs END,
         w.cmax + CASE WHEN d.outcome = 'created' AND lower(r.role) = 'customer' THEN 1 ELSE 0 END,
         w.smax + CASE WHEN d.outcome = 'created' AND lower(r.role) = 'shopkeeper' THEN 1 ELSE 0 END
  FROM walk w JOIN f r ON r.i = w.i + 1,
  LATERAL (SELECT CASE WHEN NOT r.ok THEN 'bad_request'
                       WHEN COALESCE(r.role, '') = '' OR COALESCE(r.full_name, '') = '' OR COALESCE(r.email, '') = ''
                            THEN 'missing_field'
                       WHEN list_contains(w.emails, lower(r.email)) THEN 'email_taken'
                       WHEN lower(r.role) NOT IN ('customer', 'shopkeeper') THEN 'invalid_role'
                       WHEN lower(r.role) = 'shopkeeper'
                            AND (COALESCE(r.mobile, '') = '' OR COALESCE(r.shop_name, '') = ''
                                 OR COALESCE(r.shop_address, '') = '' OR COALESCE(r.reg, '') = '') THEN 'missing_field'
                       WHEN lower(r.role) = 'shopkeeper' AND list_contains(w.regs, lower(r.reg)) THEN 'registration_taken'
                       ELSE 'created' END AS outcome) d)
SELECT seq, outcome, account_id FROM walk WHERE i > 0
