-- Every status event with the acting shop's name.
SELECT e.history_id, e.order_id, e.shopkeeper_id, e.status, e.note, e.updated_by, s.shop_name AS shopkeeper_name,
       strftime(e.created_at, '%Y-%m-%d %H:%M:%S') AS created_at_formatted
FROM order_status_history e LEFT JOIN shopkeepers s ON s.id = e.shopkeeper_id
ORDER BY e.created_at DESC, e.history_id
