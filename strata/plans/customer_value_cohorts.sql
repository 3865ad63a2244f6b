-- Mean cumulative revenue per cohort member by months since the first valid order.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, date_trunc('month', order_date)::DATE AS month, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), c AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
r AS (SELECT cohort_month, month, SUM(amount) AS rev FROM o JOIN c USING (customer_id) GROUP BY ALL),
g AS (
  SELECT cohort_month, unnest(generate_series(cohort_month, (SELECT MAX(month) FROM o), INTERVAL 1 MONTH))::DATE AS month FROM s
), f AS (
  SELECT g.cohort_month, g.month, cohort_size, COALESCE(rev, 0) AS revenue,
         SUM(COALESCE(rev, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
  FROM g JOIN s USING (cohort_month) LEFT JOIN r USING (cohort_month, month)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size::BIGINT AS cohort_size,
       revenue, cumulative_revenue,
       sign(cumulative_revenue) * ((2 * abs(CAST(cumulative_revenue * 100 AS HUGEINT)) + cohort_size) // (2 * cohort_size))::DOUBLE / 100
         AS value_per_customer
FROM f
