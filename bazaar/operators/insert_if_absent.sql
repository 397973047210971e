-- Buyers plus each admin row whose id and email (ignoring case) match no buyer.
SELECT id, full_name, email, mobile, created_at FROM customers
UNION ALL
SELECT a.id, a.full_name, a.email, a.mobile, a.created_at FROM admins a
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = a.id)
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE lower(c.email) = lower(a.email))
  AND NOT EXISTS (SELECT 1 FROM admins b WHERE b.id = a.id AND b.id < a.id)
  AND NOT EXISTS (SELECT 1 FROM admins b WHERE lower(b.email) = lower(a.email) AND b.id < a.id)
