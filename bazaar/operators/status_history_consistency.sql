-- Latest system or admin event of each order against its header status.
SELECT h.order_id, h.status AS header_status,
       (SELECT e.status FROM order_status_history e WHERE e.order_id = h.order_id AND e.updated_by IN ('system', 'admin')
        ORDER BY e.created_at DESC NULLS LAST, e.history_id DESC LIMIT 1) AS last_status,
       CAST((SELECT COUNT(*) FROM order_status_history e WHERE e.order_id = h.order_id AND e.updated_by IN ('system', 'admin')) AS BIGINT) AS event_count,
       COALESCE((SELECT e.status FROM order_status_history e WHERE e.order_id = h.order_id AND e.updated_by IN ('system', 'admin')
                 ORDER BY e.created_at DESC NULLS LAST, e.history_id DESC LIMIT 1) = h.status, FALSE) AS consistent
FROM order_headers h
