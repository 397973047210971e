-- Listings whose name or displayed description holds 'kettle', literally and ignoring case.
SELECT p_id, pname, display_description FROM (
  SELECT p_id, pname,
         CASE WHEN description IS NULL OR description = '' THEN 'No description' ELSE description END AS display_description
  FROM products) t
WHERE COALESCE(strpos(lower(pname), 'kettle') > 0, FALSE) OR strpos(lower(display_description), 'kettle') > 0
