-- Product patches: which fields apply, whether their numbers parse, and whether the listing exists.
WITH r AS (
  SELECT seq, path_id, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests WHERE route = 'PUT /api/admin/products/:id'),
f AS (
  SELECT seq, path_id, ok, json_keys(b) AS keys,
         json_extract_string(b, '$.pname') AS pname, json_extract_string(b, '$.category') AS category,
         json_extract_string(b, '$.price') AS price, json_extract_string(b, '$.discount') AS discount,
         json_extract_string(b, '$.quantity') AS quantity, json_extract_string(b, '$.file_name') AS file_name
  FROM (SELECT seq, path_id, ok, CASE WHEN ok THEN body END AS b FROM r) x),
g AS (
  SELECT f.*,
         COALESCE(pname <> '', FALSE) AS a_pname, COALESCE(category <> '', FALSE) AS a_category,
         COALESCE(price <> '', FALSE) AS a_price,
         COALESCE(list_contains(keys, 'description'), FALSE) AS a_description,
         COALESCE(list_contains(keys, 'discount'), FALSE) AS a_discount,
         COALESCE(list_contains(keys, 'quantity'), FALSE) AS a_quantity,
         COALESCE(list_contains(keys, 'size'), FALSE) AS a_size,
         COALESCE(file_name <> '', FALSE) AS a_image
  FROM f),
o AS (
  SELECT seq,
         CASE WHEN NOT ok THEN 'bad_request'
              WHEN NOT (a_pname OR a_category OR a_price OR a_description OR a_discount OR a_quantity OR a_size OR a_image)
                   THEN 'no_fields'
              WHEN (a_price AND NOT COALESCE(regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE))
                   OR (a_discount AND NOT COALESCE(regexp_matches(discount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE))
                   OR (a_quantity AND NOT COALESCE(regexp_matches(quantity, '^\s*[+-]?[0-9]+'), FALSE))
                   THEN 'invalid_number'
              WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.p_id = g.path_id) THEN 'not_found'
              ELSE 'updated' END AS outcome
  FROM g)
SELECT seq, outcome, CAST(CASE WHEN outcome = 'updated' THEN 1 ELSE 0 END AS BIGINT) AS affected_rows FROM o
