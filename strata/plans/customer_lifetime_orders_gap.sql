-- Days since the customer's previous valid order, with the median of the customer's first-order month.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), g AS (
  SELECT order_id, customer_id, order_date,
         CAST(date_trunc('month', MIN(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month,
         LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_date
  FROM o
)
SELECT order_id, customer_id, cohort_month, previous_order_date, order_date,
       date_diff('day', previous_order_date, order_date)::INTEGER AS gap_days,
       CAST(MEDIAN(date_diff('day', previous_order_date, order_date)) OVER (PARTITION BY cohort_month) AS DECIMAL(11,1)) AS cohort_median_gap
FROM g WHERE previous_order_date IS NOT NULL
