-- Ten customers with the largest total spent over their orders of any status.
WITH spend AS (
  SELECT c.id, c.full_name, c.email, c.mobile,
         CAST(COUNT(*) AS BIGINT) AS orders_count,
         CAST(SUM(h.total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM customers c JOIN order_headers h ON h.customer_id = c.id
  GROUP BY c.id, c.full_name, c.email, c.mobile)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, id) AS INTEGER) AS rank,
       id, full_name, email, mobile, orders_count, total_spent
FROM spend ORDER BY rank LIMIT 10
