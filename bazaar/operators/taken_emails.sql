-- Sign-up emails already used by an account, ignoring letter case only.
SELECT DISTINCT json_extract_string(body, '$.email') AS email
FROM api_requests r
WHERE route = 'POST /signup' AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) END = 'OBJECT', FALSE)
  AND COALESCE(json_extract_string(body, '$.email'), '') <> ''
  AND lower(json_extract_string(body, '$.email')) IN (
      SELECT lower(email) FROM admins UNION SELECT lower(email) FROM customers UNION SELECT lower(email) FROM shopkeepers)
