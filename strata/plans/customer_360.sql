-- One profile row per customer id.
WITH ids AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
names AS (SELECT customer_id, MAX(customer_name) AS customer_name FROM silver_customers GROUP BY customer_id),
o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, amount FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
), os AS (SELECT customer_id, COUNT(*) AS orders, SUM(amount) AS revenue, MAX(order_date) AS last_order_date FROM o GROUP BY customer_id),
p AS (
  SELECT o.customer_id,
         SUM(transaction_amount) FILTER (WHERE lower(payment_status) IN ('completed', 'success', 'approved')) AS paid_volume,
         COUNT(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'refunded') AS refunds
  FROM (SELECT DISTINCT * FROM raw_payments) pay JOIN o USING (order_id) GROUP BY o.customer_id
), e AS (
  SELECT * FROM raw_customer_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1
), w AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2024-06-01') AS events_30d,
         COUNT(DISTINCT session_id) FILTER (WHERE event_timestamp >= TIMESTAMP '2024-06-01') AS sessions_30d,
         MAX(event_timestamp) AS last_event_time
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, customer_name, COALESCE(orders, 0)::BIGINT AS orders, COALESCE(revenue, 0) AS revenue, last_order_date,
       COALESCE(paid_volume, 0) AS paid_volume, COALESCE(refunds, 0)::BIGINT AS refunds,
       COALESCE(events_30d, 0)::BIGINT AS events_30d, COALESCE(sessions_30d, 0)::BIGINT AS sessions_30d, last_event_time
FROM ids LEFT JOIN names USING (customer_id) LEFT JOIN os USING (customer_id) LEFT JOIN p USING (customer_id) LEFT JOIN w USING (customer_id)
