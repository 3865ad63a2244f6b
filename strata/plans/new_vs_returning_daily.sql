-- Per day: first-time versus returning customers and their revenue.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), f AS (SELECT customer_id, MIN(order_date) AS first_date FROM o GROUP BY customer_id)
SELECT order_date,
       COUNT(DISTINCT customer_id) FILTER (WHERE first_date = order_date)::BIGINT AS new_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE first_date < order_date)::BIGINT AS returning_customers,
       COALESCE(SUM(amount) FILTER (WHERE first_date = order_date), 0) AS new_revenue,
       COALESCE(SUM(amount) FILTER (WHERE first_date < order_date), 0) AS returning_revenue
FROM o JOIN f USING (customer_id) GROUP BY order_date
