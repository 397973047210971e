-- Order ids for checkout requests, after the largest numeric suffix of existing ids.
SELECT seq, 'ORD' || CAST(COALESCE((SELECT MAX(TRY_CAST(substr(order_id, 4) AS BIGINT)) FROM order_headers
                                   WHERE regexp_matches(order_id, '^ORD[0-9]+$')), 10000)
                          + row_number() OVER (ORDER BY seq) AS VARCHAR) AS order_id
FROM api_requests WHERE route = 'POST /api/order/checkout'
