-- Orders per month since each buyer's first one.
WITH dated AS (
  SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
         date_trunc('month', created_at)::DATE AS month
  FROM order_headers WHERE created_at IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT d.cohort_month, date_diff('month', d.cohort_month, d.month)::INTEGER AS months_since, any_value(c.cohort_size),
       count(DISTINCT d.customer_id) AS buyers, count(*) AS orders_count,
       coalesce(sum(d.total_amount), 0)::DECIMAL(20,2) AS revenue,
       count(DISTINCT d.customer_id) / any_value(c.cohort_size) AS retention
FROM dated d JOIN cohorts c ON c.cohort_month = d.cohort_month
GROUP BY d.cohort_month, d.month
