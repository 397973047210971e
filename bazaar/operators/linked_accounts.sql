-- Every account that another one can be reached from by shared emails and phone numbers.
WITH RECURSIVE account AS (
  SELECT role, id, nullif(lower(trim(email, ' ')), '') AS email, right(digits, 10) AS phone
  FROM (SELECT *, CASE WHEN length(d) >= 10 THEN d END AS digits
        FROM (SELECT *, regexp_replace(split_part(mobile, 'ext', 1), '[^0-9]', '', 'g') AS d
              FROM (SELECT 'admin' AS role, id, email, mobile FROM admins
                    UNION ALL SELECT 'customer', id, email, mobile FROM customers
                    UNION ALL SELECT 'shopkeeper', id, email, mobile FROM shopkeepers)))),
shared AS (SELECT a.role, a.id, b.role AS other_role, b.id AS other
           FROM account a JOIN account b ON a.email = b.email
           UNION SELECT a.role, a.id, b.role, b.id FROM account a JOIN account b ON a.phone = b.phone),
reached AS (
  SELECT role, id, other_role, other FROM shared
  UNION
  SELECT r.role, r.id, s.other_role, s.other FROM reached r JOIN shared s ON r.other_role = s.role AND r.other = s.id)
SELECT min(other) AS group_id, role, id AS account_id, count(*) AS group_size
FROM reached GROUP BY role, id HAVING count(*) > 1
