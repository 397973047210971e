-- Hours from order to status, with percentiles taken from the sorted list of each seller.
WITH times AS (
  SELECT o.shopkeeper_id, h.order_id, e.status,
         date_diff('microsecond', any_value(h.created_at), min(e.created_at)) / 3600000000.0 AS hours
  FROM (SELECT DISTINCT shopkeeper_id, order_id FROM shopkeeper_orders) o
  JOIN order_headers h ON h.order_id = o.order_id
  JOIN order_status_history e ON e.order_id = o.order_id AND (e.updated_by = 'admin' OR e.shopkeeper_id = o.shopkeeper_id)
  WHERE e.status IN ('processing', 'shipped', 'delivered', 'cancelled')
  GROUP BY o.shopkeeper_id, h.order_id, e.status)
SELECT shopkeeper_id, status, count(*) AS orders_count, quantile_disc(hours, 0.5)::DOUBLE AS median_hours,
       quantile_disc(hours, 0.9)::DOUBLE AS p90_hours, max(hours)::DOUBLE AS max_hours
FROM times WHERE hours IS NOT NULL GROUP BY shopkeeper_id, status
