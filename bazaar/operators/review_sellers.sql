-- Approve and reject requests: decided from any state when the seller exists.
SELECT seq,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = r.path_id) THEN 'not_found'
            WHEN route LIKE '%/approve' THEN 'approved' ELSE 'rejected' END AS outcome,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = r.path_id) THEN 1 ELSE 0 END AS BIGINT) AS affected_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = r.path_id) THEN NULL
            WHEN route LIKE '%/approve' THEN 'approved' ELSE 'rejected' END AS final_status,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shopkeepers s WHERE s.id = r.path_id) THEN NULL
            ELSE route LIKE '%/approve' END AS final_verified
FROM api_requests r
WHERE route IN ('PUT /api/admin/shopkeepers/:id/approve', 'PUT /api/admin/shopkeepers/:id/reject')
