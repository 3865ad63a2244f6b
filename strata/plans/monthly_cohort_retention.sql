-- Cohorts by first valid order month; retention rounded half away from zero with integer arithmetic.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM o),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
act AS (
  SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, COUNT(*) AS active_customers
  FROM a JOIN c USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size::BIGINT AS cohort_size, active_customers::BIGINT AS active_customers,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size))::DOUBLE / 100 AS retention_pct
FROM act JOIN s USING (cohort_month)
