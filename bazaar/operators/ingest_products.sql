-- Listing uploads: outcome from the form fields and the seller table, new ids in seq order, stock and sizes.
WITH r AS (
  SELECT seq, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END, FALSE) AS ok
  FROM api_requests WHERE route = 'POST /add-product'),
f AS (
  SELECT seq, ok,
         json_extract_string(b, '$.shopkeeper_id') AS sid, json_extract_string(b, '$.pname') AS pname,
         json_extract_string(b, '$.category') AS category, json_extract_string(b, '$.price') AS price,
         json_extract_string(b, '$.discount') AS discount, json_extract_string(b, '$.direct_quantity') AS direct,
         json_extract_string(b, '$.quantities') AS qt,
         CASE WHEN json_type(b, '$.sizes') = 'ARRAY' THEN json_extract_string(b, '$.sizes[*]') END AS sizes
  FROM (SELECT seq, ok, CASE WHEN ok THEN body END AS b FROM r) x),
o AS (
  SELECT f.*,
         CASE WHEN NOT ok THEN 'bad_request'
              WHEN sid IS NULL OR sid = '' OR NOT starts_with(sid, 'S') THEN 'invalid_seller'
              WHEN pname IS NULL OR pname = '' OR category IS NULL OR category = '' OR price IS NULL OR price = ''
                   THEN 'missing_field'
              WHEN NOT COALESCE(regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE)
                   OR (discount IS NOT NULL AND discount <> ''
                       AND NOT COALESCE(regexp_matches(discount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), FALSE))
                   THEN 'invalid_number'
              WHEN NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = f.sid) THEN 'seller_not_found'
              ELSE 'created' END AS outcome,
         CASE WHEN qt IS NOT NULL AND json_valid(qt) AND json_type(CASE WHEN json_valid(qt) THEN qt END) = 'OBJECT'
              THEN qt END AS qobj
  FROM f),
s AS (
  SELECT o.*,
         CASE WHEN direct IS NOT NULL AND direct <> ''
              THEN TRY_CAST(NULLIF(regexp_extract(direct, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT)
              WHEN qt IS NOT NULL AND qt <> ''
              THEN CASE WHEN qobj IS NULL THEN 1
                        ELSE COALESCE(list_sum(list_transform(COALESCE(sizes, []), lambda z: COALESCE(TRY_CAST(NULLIF(
                               regexp_extract(json_extract_string(qobj, '$."' || z || '"'), '^\s*([+-]?[0-9]+)', 1), '')
                               AS BIGINT), 0))), 0) END
              ELSE 1 END AS raw_q
  FROM o)
SELECT seq, outcome,
       CASE WHEN outcome = 'created'
            THEN 'P' || CAST((SELECT COALESCE(MAX(TRY_CAST(substr(p_id, 2) AS BIGINT)), 1110) FROM products
                              WHERE regexp_matches(p_id, '^P[0-9]+$'))
                             + row_number() OVER (PARTITION BY outcome = 'created' ORDER BY seq) AS VARCHAR) END AS p_id,
       CASE WHEN outcome = 'created' THEN CAST(CASE WHEN raw_q IS NULL OR raw_q < 1 THEN 1 ELSE raw_q END AS INTEGER) END
         AS quantity,
       CASE WHEN outcome = 'created' THEN CASE WHEN len(COALESCE(sizes, [])) > 0 THEN array_to_string(sizes, ', ')
                                              ELSE 'One Size' END END AS size
FROM s
