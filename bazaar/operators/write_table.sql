-- The status log as written and read back: every row, unchanged.
SELECT history_id, order_id, shopkeeper_id, status, note, updated_by, created_at FROM order_status_history
