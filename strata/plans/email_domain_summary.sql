-- Customers, recent sign-ups, buyers and revenue per email domain of silver customers.
WITH pairs AS (SELECT DISTINCT customer_id, email_domain FROM silver_customers),
act AS (SELECT customer_id, bool_or(is_active) AS active FROM silver_customers GROUP BY customer_id),
o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), spend AS (SELECT customer_id, SUM(amount) AS revenue FROM o GROUP BY customer_id)
SELECT email_domain, COUNT(DISTINCT customer_id)::BIGINT AS customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE active)::BIGINT AS active_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE revenue IS NOT NULL)::BIGINT AS buyers,
       COALESCE(SUM(revenue), 0) AS revenue
FROM pairs LEFT JOIN act USING (customer_id) LEFT JOIN spend USING (customer_id) GROUP BY email_domain
