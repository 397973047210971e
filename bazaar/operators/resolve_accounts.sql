-- Login lookup: admin first, then customer, then seller; smallest id within a table.
WITH logins AS (
  SELECT seq, CASE WHEN COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) END = 'OBJECT', FALSE) THEN json_extract_string(body, '$.email') END AS email
  FROM api_requests WHERE route = 'POST /login'),
acc AS (
  SELECT 0 AS pr, 'admin' AS role, id, full_name, email, NULL::VARCHAR AS shop_name, NULL::VARCHAR AS status, NULL::BOOLEAN AS verified FROM admins
  UNION ALL SELECT 1, 'customer', id, full_name, email, NULL, NULL, NULL FROM customers
  UNION ALL SELECT 2, 'shopkeeper', id, full_name, email, shop_name, status, verified FROM shopkeepers),
ranked AS (
  SELECT l.seq, a.*, row_number() OVER (PARTITION BY l.seq ORDER BY a.pr, a.id) AS rn
  FROM logins l JOIN acc a ON lower(a.email) = lower(l.email))
SELECT l.seq, COALESCE(r.role, 'not_found') AS role, r.id AS account_id, r.full_name, r.email, r.shop_name, r.status, r.verified
FROM logins l LEFT JOIN ranked r ON r.seq = l.seq AND r.rn = 1
