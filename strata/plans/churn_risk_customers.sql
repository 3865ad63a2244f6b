-- Repeat customers whose last valid order is 91 to 365 days before 2024-07-01.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), c AS (
  SELECT customer_id, COUNT(*)::BIGINT AS orders, SUM(amount) AS revenue, MIN(order_date) AS first_order_date,
         MAX(order_date) AS last_order_date, (DATE '2024-07-01' - MAX(order_date))::INTEGER AS days_since_last_order
  FROM o GROUP BY customer_id
)
SELECT * FROM c WHERE orders >= 2 AND days_since_last_order BETWEEN 91 AND 365
