-- Profiles by id: the first letter picks the table, the id matches ignoring case.
WITH ids AS (SELECT DISTINCT actor_id AS id FROM api_requests WHERE actor_id IS NOT NULL),
acc AS (
  SELECT 'admin' AS role, id AS aid, full_name, email, mobile, FALSE AS verified, created_at FROM admins
  UNION ALL SELECT 'customer', id, full_name, email, mobile, FALSE, created_at FROM customers
  UNION ALL SELECT 'shopkeeper', id, full_name, email, mobile, verified, created_at FROM shopkeepers),
want AS (
  SELECT id, CASE upper(substr(id, 1, 1)) WHEN 'C' THEN 'customer' WHEN 'S' THEN 'shopkeeper' WHEN 'A' THEN 'admin' END AS w
  FROM ids),
m AS (
  SELECT w.id, w.w, a.*, row_number() OVER (PARTITION BY w.id ORDER BY a.aid) AS rn
  FROM want w JOIN acc a ON a.role = w.w AND upper(a.aid) = upper(w.id))
SELECT w.id,
       CASE WHEN w.w IS NULL THEN 'invalid' WHEN m.id IS NULL THEN 'not_found' ELSE w.w END AS role,
       m.full_name, m.email, m.mobile, m.verified, m.created_at
FROM want w LEFT JOIN m ON m.id = w.id AND m.rn = 1
