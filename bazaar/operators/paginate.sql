-- Page 3 of the order report at 10 rows a page, with page metadata.
WITH ordered AS (
  SELECT order_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id) AS position FROM order_headers),
total AS (SELECT COUNT(*) AS n FROM order_headers)
SELECT CAST(position AS BIGINT) AS position, order_id, 3 AS current_page, 10 AS items_per_page,
       CAST(n AS BIGINT) AS total_items, CAST(CEIL(n / 10.0) AS BIGINT) AS total_pages
FROM ordered, total
WHERE position BETWEEN 21 AND 30
ORDER BY position
