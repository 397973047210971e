-- Latest 30 order days: orders, revenue and mean order value rounded half up to 6 places.
SELECT CAST(created_at AS DATE) AS date,
       CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS daily_revenue,
       CAST(ROUND(SUM(total_amount) * 1000000 / COUNT(*)) / 1000000 AS DECIMAL(14,6)) AS avg_order_value
FROM order_headers
WHERE created_at IS NOT NULL
GROUP BY 1
ORDER BY 1 DESC
LIMIT 30
